"""End-to-end jobs: data acquisition, updating all layers, reprocessing and run reporting."""
