"""Every corpus query over whole tables, against plain versions of the same rules."""

import glob
import hashlib
import os
import re
import sys
import zlib

import duckdb
import numpy as np
import pytest
import sentencepiece
import tiktoken
import xxhash

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from tallyline.llm import bpe, queries

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
UNSPACED = re.compile("[^\\x20\\x09-\\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
sha256 = lambda text: hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(folder):
    """The text of each document, '' for null, by id."""
    return {i: t or "" for i, t in table(folder, "documents", "doc_id, text")}


def table(folder, name, columns):
    path = f"{folder}/{name}.parquet"
    return duckdb.sql(f"SELECT {columns} FROM '{path if os.path.isfile(path) else glob.glob(path + '/*.parquet')}'").fetchall()


def result(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_benchmark_leaks(spark, folder, texts):
    windows = {}
    for item, text in table(folder, "benchmark", "item_id, text"):
        words = WORD.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    wanted = []
    for i, text in texts.items():
        words, hit, items = WORD.findall(text.translate(LOWER)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    items |= found
                    hit |= set(range(k, k + n))
        wanted.append((i, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert result(queries.benchmark_leaks(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == sorted(wanted)


def test_repeated_passages(spark, folder, texts):
    first, wanted = {}, []
    split = {i: UNSPACED.findall(t) for i, t in texts.items()}
    for i in sorted(split):
        for k in range(len(split[i]) - 12):
            first.setdefault(tuple(split[i][k:k + 13]), i)
    for i, words in split.items():
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for p in range(k, k + 13)}
        wanted.append((i, len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert result(queries.repeated_passages(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(wanted)


def test_document_shards(spark, folder, texts):
    found = queries.document_shards(spark, folder).collect()
    assert sorted((r.doc_id, r.n_bytes) for r in found) == sorted((i, len(t.encode())) for i, t in texts.items())
    for shard in {r.shard for r in found}:
        own = [r for r in found if r.shard == shard]
        assert {(r.shard_bytes, r.shard_docs) for r in own} == {(sum(r.n_bytes for r in own), len(own))}


def test_near_duplicate_groups(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = UNSPACED.findall(text.translate(LOWER))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = ((hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).sum(0)
        prints[i] = sum(1 << b for b in range(64) if 2 * int(bits[b]) > len(hashes))
    group = {i: i for i in prints}
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(ids.tolist()):
            least = min(group[j] for j in ids[near[k]].tolist())
            changed |= least < group[i]
            group[i] = min(least, group[i])
    assert result(queries.near_duplicate_groups(spark, folder), "doc_id", "fingerprint", "component_id") == sorted((i, f"{prints[i]:016x}", group[i]) for i in prints)


def test_toxicity_scores(spark, folder, texts):
    found = queries.toxicity_scores(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in found) == sorted((i, zlib.crc32(str(i).encode()) % 5 == 0) for i in texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_bpe_round_trip(spark, folder, texts):
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(queries.ranks_path()), special_tokens={})
    ids = {i: np.array(plain.encode_ordinary(t), "<u4") for i, t in texts.items()}
    assert result(queries.bpe_round_trip(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted((i, len(ids[i]), sha256(ids[i].tobytes()), sha256(t)) for i, t in texts.items())


def test_page_archives(spark, folder):
    pages = {i: (html or "").encode() for i, html in table(folder, "pages", "page_id, html")}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    wanted = []
    for i, payload in pages.items():
        revisit = len(payload) >= 100 and first[payload] != i
        wanted.append((i, len(payload), sha256(payload), "revisit" if revisit else "response", first[payload] if revisit else None))
    assert sorted(result(queries.page_archives(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"), key=repr) == sorted(wanted, key=repr)


def test_edited_fingerprints(spark, folder, texts):
    order = sorted(texts, reverse=True)
    following = dict(zip(order, order[1:] + order[:1]))
    edited = {i: t[:len(t) - len(t) // 2] + texts[following[i]][:len(t) // 2] for i, t in texts.items()}
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, folder).collect()}
    assert sorted((i, r.n_chars, r.edited_sha256) for i, r in found.items()) == sorted((i, len(t), sha256(edited[i])) for i, t in texts.items())
    of_text = {}
    for i, r in found.items():
        assert of_text.setdefault(texts[i], r.fingerprint) == r.fingerprint and 0 <= min(r.near_edited, r.near_next) and max(r.near_edited, r.near_next) <= 1
        assert r.near_next == 1 or texts[i] != texts[following[i]]


def test_document_languages(spark, folder, texts):
    labels = {i: lang for i, lang in table(folder, "documents", "doc_id, lang")}
    found = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all((r.lang_pred == "und") == (not any(map(str.isalpha, texts[i]))) for i, r in found.items())
    known = [i for i, r in found.items() if r.held_out and labels[i] and r.lang_pred != "und"]
    assert sum(found[i].lang_pred == labels[i] for i in known) >= 0.9 * len(known)


def plain_personal_data(text):
    """Spans of the plain kinds by their patterns."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(s))) % 10 == 0
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end(), kind) for k, (kind, pattern, right) in enumerate(rules) for m in re.finditer(pattern, text) if right(m[0]))


def test_personal_data_spans(spark, folder, texts):
    wanted = []
    for i, text in texts.items():
        spans = plain_personal_data(text)
        wanted.append((i, *[sum(s[3] == kind for s in spans) for kind in ("email", "ip", "card", "phone")], sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans))))
    assert result(queries.personal_data_spans(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(wanted)


def test_embedding_codes(spark, folder):
    found = queries.embedding_codes(spark, folder).collect()
    usable = [i for i, v in table(folder, "embeddings", "vec_id, embedding") if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    assert sorted(r.vec_id for r in found) == sorted(usable) and {len(r.code) for r in found} == {16} and len({r.codebooks_sha256 for r in found}) == 1


def test_document_token_counts(spark, folder, texts):
    encode = sentencepiece.SentencePieceProcessor(model_file=queries.pieces_path()).encode
    wanted = [(i, len(t.encode()), n := len(encode(t)), n > 4096) for i, t in texts.items()]
    assert result(queries.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(wanted)


def test_pipeline(spark, folder, texts, tmp_path):
    """Each stage takes what the last one kept; documents keep their columns until they are encoded."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {i for i, t in texts.items() if any(map(str.isalpha, t))}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        given = docs
        stage(spark, given, folder).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.count() == len(ids) and ids <= kept and (k == 4 or docs.columns == columns)
        assert ids == kept if name in ("language", "personal_data", "encoding") else len(ids) > len(kept) / 2
        assert stage(spark, given.limit(0), folder).count() == 0
        kept = ids
    assert {"ids", "n_tokens", "n_bytes"} <= set(docs.columns)
