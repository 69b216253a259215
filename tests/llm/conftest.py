from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import cluster_like_settings, settings


@pytest.fixture(autouse=True)
def split_as_on_a_cluster(spark):
    with settings(spark, cluster_like_settings(partitions=3)):
        yield


@pytest.fixture(scope="session")
def corpus_dir(sample_data):
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    """Return the text of each sample document, keyed by ``doc_id``."""
    documents = pq.read_table(Path(corpus_dir, "documents.parquet")).to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in documents}
