import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Build a documents-like table from rows, spread over a few partitions."""

    def build(rows, schema="doc_id bigint, text string, lang string, source string, n_chars bigint"):
        width = len(schema.split(","))
        padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
        return spark.createDataFrame(padded, schema).repartition(3)

    return build
