"""Statistical models of flights, routes and airports."""
