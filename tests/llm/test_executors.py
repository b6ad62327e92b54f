"""Text operations on executors that have no copy of this package."""

import os
import subprocess
import sys
import tempfile

import shelfwatch

SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])
from shelfwatch.session import build_session
from shelfwatch.llm import (bpe, collocations, divergence, fingerprints, language, lines, mixing, near_copies, neighbours,
                            personal_data, secrets, set_join, substrings)
spark = build_session("local[4]", 4, **{"spark.checkpoint.dir": os.getcwd()})

def importable(batches):
    import importlib.util, pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"found": [importlib.util.find_spec("shelfwatch") is not None]})

assert not spark.range(1).mapInArrow(importable, "found boolean").first().found
for job in (substrings.repeated_strings, mixing.mixed_documents, neighbours.embedding_neighbours, bpe.token_digests, near_copies.document_classes,
            secrets.document_secrets, language.document_languages, personal_data.document_personal_data, fingerprints.document_fingerprints,
            lines.documents_without_boilerplate, set_join.document_links, divergence.document_source_divergence, collocations.document_collocations):
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
    print("done", job.__name__, flush=True)
"""


def test_operations_need_no_installed_package(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(shelfwatch.__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH" or root not in v}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, sf0001], cwd=tempfile.mkdtemp(prefix="alone-"), env=env, capture_output=True, text=True,
                          timeout=600, check=False)
    assert done.stdout.count("done") == 13, done.stdout + done.stderr[-3000:]
