import os

import numpy as np
import tiktoken
from corpus import documents, mixed_corpus

from tallyline.llm import bpe
from tallyline.llm.queries import ranks_path
from tallyline.llm.scratch import Scratch


def test_ids_are_those_of_the_plain_encoder_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(ranks_path(os.environ["TOKENIZER_DIR"]))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = mixed_corpus(9) + [(70, "it's  we'll\n\n  x '''s don't <|endoftext|> 12345 ½٣   z   "), (71, "a" * 3000), (72, "\x00\x1f\r\n")]
    scratch = Scratch(spark, "bpe")
    found = bpe.decode(bpe.encode(documents(spark, rows), ranks, scratch), ranks).collect()
    scratch.clear()
    got = sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded.decode()) for r in found), key=repr)
    assert got == sorted(((i, plain.encode_ordinary(t or ""), t or "") for i, t in rows), key=repr)


def test_empty_corpus(spark):
    scratch = Scratch(spark, "bpe")
    ranks = bpe.read_ranks(ranks_path())
    assert bpe.decode(bpe.encode(documents(spark, []), ranks, scratch), ranks).count() == 0
    scratch.clear()
