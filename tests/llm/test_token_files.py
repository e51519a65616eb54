import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlake.llm.token_files import read_documents, read_token_files, write_token_files
from firmlake.session import fresh_dir

from .corpus import odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_round_trip_of_odd_rows(spark, vocabulary):
    docs = odd_documents(spark).union(spark.createDataFrame([(20 + k, t, *"enabc") for k, t in enumerate(["a  b", " a\n", "\n\n b ", "it's. x,", "<|x|>"])], odd_documents(spark).schema))
    folder = fresh_dir(spark, "tokens")
    write_token_files(docs, vocabulary, folder)
    tokenizer = Tokenizer.from_file(vocabulary)
    expected, start = [], 0
    for doc_id, text in sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    back = read_token_files(spark, folder).select(F.coalesce("doc_id", F.lit(-1)), "start", (F.length("ids") / 4).cast("long"), F.crc32("ids"))
    assert sorted(tuple(r) for r in back.collect()) == expected

    index = spark.read.parquet(f"{folder}/index").filter("doc_id = 6")
    assert read_documents(spark, folder, index).count() == 1


def test_no_documents(spark, vocabulary):
    folder = fresh_dir(spark, "tokens")
    write_token_files(odd_documents(spark).limit(0), vocabulary, folder)
    assert read_token_files(spark, folder).count() == 0
