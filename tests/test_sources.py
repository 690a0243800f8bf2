import gzip
import io
import json
import os
import tarfile
import tempfile

import pyarrow.parquet as pq
import pytest

from citeweave.operators import corpus as C
from citeweave.plans.jobs import main
from frames import normalized


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def _records(path):
    return pq.read_table(path).to_pylist()


def test_corpus_job_writes_table_and_refuses_repeated_ids(spark, small, scratch):
    rows = _records(f"{small}/citation_assertions.parquet")
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/all.json", "w") as fh:
        json.dump(rows, fh)
    main(["corpus-to-parquet", "--input", f"{scratch}/in", "--output", f"{scratch}/corpus"])
    written = spark.read.parquet(f"{scratch}/corpus")
    want = C.flatten_corpus(spark.read.parquet(f"{small}/citation_assertions.parquet"))
    assert normalized(written.collect()) == normalized(want.select(*written.columns).collect())
    os.makedirs(f"{scratch}/dup")
    with open(f"{scratch}/dup/all.json", "w") as fh:
        json.dump(rows + rows[:1], fh)
    with pytest.raises(ValueError):
        main(["corpus-to-parquet", "--input", f"{scratch}/dup", "--output", f"{scratch}/dup_out"])
    assert not os.path.exists(f"{scratch}/dup_out")


def _add_member(archive, name, lines):
    data = gzip.compress("".join(line + "\n" for line in lines).encode())
    info = tarfile.TarInfo(name)
    info.size = len(data)
    archive.addfile(info, io.BytesIO(data))
