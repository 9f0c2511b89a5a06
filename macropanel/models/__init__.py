"""Panel data models. Executors reduce the data to small aggregates, and only the final solve runs on the driver."""
