import pytest

SCHEMA = "doc_id bigint, text string, source string, _hit string, label string, size string, component_id string"


@pytest.fixture(scope="session")
def table(spark):
    """Builds a table of texts with extra columns whose names operators use themselves."""

    def build(texts: dict):
        rows = [(i, t, None if i % 3 == 0 else f"s{i % 3}", "x", "y", "z", None) for i, t in texts.items()]
        return spark.createDataFrame(rows, SCHEMA)

    return build
