"""The reports and ingest steps as DataFrame -> DataFrame functions, each with SQL stating what it returns where SQL can."""
