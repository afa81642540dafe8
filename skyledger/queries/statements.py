"""SQL equivalents of the queries, for running in DuckDB against views named after the snapshot tables."""

from importlib.resources import files


def all_statements() -> dict[str, str]:
    """Return a mapping from query name to its equivalent SQL statement."""
    resources = sorted(files(__package__).iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in resources
        if file.name.endswith(".sql")
    }
