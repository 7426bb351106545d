import sentencepiece
from corpus import documents, mixed_corpus

from tallyline.llm import token_counts
from tallyline.llm.queries import pieces_path
from tallyline.llm.scratch import Scratch


def test_counts_are_those_of_the_plain_encoder(spark):
    encode = sentencepiece.SentencePieceProcessor(model_file=pieces_path()).encode
    rows = mixed_corpus(4) + [(70, "  it's   <s>we'll</s>\n\n  x\t '''s ▁▁ ▁a 12345 ½٣   z   "), (71, "a" * 3000), (72, "\x00\x1f\r\n"), (73, " "), (74, "漢字かな交じり文。東京都の天気は晴れです" * 9),
                                     (75, "Привет, мир! Ελληνικά עברית العربية हिन्दी 한국어 👩‍👩‍👧 é"), (76, "word "), (77, "▁"), (78, "<0x0A><unk>")]
    scratch = Scratch(spark, "token_counts")
    found = token_counts.count_tokens(documents(spark, rows), token_counts.read_vocabulary(pieces_path()), scratch).collect()
    scratch.clear()
    assert sorted(map(tuple, found), key=repr) == sorted(((i, len((t or "").encode()), len(encode(t or ""))) for i, t in rows), key=repr)


def test_empty_corpus(spark):
    scratch = Scratch(spark, "token_counts")
    assert token_counts.count_tokens(documents(spark, []), token_counts.read_vocabulary(pieces_path()), scratch).count() == 0
    scratch.clear()
