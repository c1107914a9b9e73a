"""landfall: incremental ingestion and history for recurring file and report deliveries.

The library turns messy daily deliveries (irregular CSV, zipped pipe-delimited text,
spreadsheet reports, nested JSON ad reports) into clean analytical tables with Spark:
it lists a landing folder, skips files already recorded in a load ledger, parses the
new files on executors, lands their rows as text, deduplicates, derives each entity's
current state and keeps a type-2 change history.

Subpackages:
    functions  column expressions (null tokens, header names, timestamps, digests)
    sources    readers that turn file contents into rows
    operators  DataFrame -> DataFrame building blocks (selection, ledgers, dedup, history)
    plans      the composed feed models and daily jobs
    streaming  Structured Streaming forms of the loaders
"""

__version__ = "0.1.0"
