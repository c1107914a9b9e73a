"""DataFrame -> DataFrame building blocks of the ingestion and history models."""
