"""Data sources and sinks: tables, landing directories, the weather API and databases."""
