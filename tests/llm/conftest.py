import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge-case documents with extra columns whose names collide with the operators' output and internal columns."""
    return samples.with_conflicting_columns(
        samples.documents(spark, samples.EDGE_CASE_ROWS)
    )
