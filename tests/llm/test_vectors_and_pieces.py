"""Whitening, vector codes and sentence pieces against brute force and the standard library of each."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tracksmith.llm import sentence_pieces, vector_codes, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int, x string, whitened string, code string, error string, component string"


def _table(spark, folder, vectors: list, labels=None) -> str:
    """An ``embeddings`` table whose further columns have the names of results."""
    rows = [(i, v, labels[i] if labels else None, *"abcde") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, EMBEDDINGS).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _odd_vectors(size: int) -> tuple[list, list[int]]:
    """Vectors with repeated and unusable ones among them, and the numbers of the usable ones."""
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(150, size)) @ draw.normal(size=(size, size))).astype("f4").tolist()
    vectors = [*good[:70], None, [None, *good[0][1:]], *good[70:], *good[:30], [float("nan"), *good[0][1:]], [*good[0][:-1], -float("inf")]]
    usable = [i for i, v in enumerate(vectors) if v is not None and None not in v and np.isfinite(v).all()]
    return vectors, usable


def test_whitened_embeddings(spark, tmp_path):
    vectors, usable = _odd_vectors(16)
    rows = whitening.whiten_embeddings(spark, _table(spark, tmp_path, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in usable for c in range(1, 9)]
    x = np.floor(np.array([vectors[i] for i in usable], float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert {r.vec_id: r.deviation for r in rows} == {i: int(((n * row - sums) ** 2).sum()) for i, row in zip(usable, x, strict=True)}
    variances, directions = np.linalg.eigh(np.cov(x.T, ddof=0))
    places = ((x - x.mean(axis=0)) @ directions / np.sqrt(variances))[:, ::-1]
    found = np.array([r.whitened for r in sorted(rows, key=lambda r: (r.vec_id, r.component))]).reshape(n, 8)
    signs = np.sign((found * places[:, :8]).sum(axis=0))
    assert np.allclose(found * signs, places[:, :8], atol=1e-8)
    explained = {r.component: r.explained for r in rows}
    assert np.allclose([explained[c] for c in range(1, 9)], variances[::-1][:8] / variances.sum(), rtol=1e-9)
    assert {r.n for r in rows} == {n} and all(r.identity_error < 1e-9 for r in rows)


def test_equal_and_missing_variances(spark, tmp_path):
    """Four dimensions of the same variance, one without any: components are at right angles, the fifth is null."""
    vectors = [[sign * (i == j) for j in range(5)] for i in range(4) for sign in (1.0, -1.0)]
    rows = whitening.whiten_embeddings(spark, _table(spark, tmp_path, vectors)).collect()
    assert all((r.whitened is None) == (r.component == 5) and r.explained == (0.25 if r.component < 5 else 0) for r in rows)
    assert len(rows) == 40 and rows[0].identity_error < 1e-12


def test_close_variances_and_large_entries(spark):
    """Two variances differ by a part in 10**24, far beyond double precision; other entries need several limbs."""
    matrix = np.array([[10**24 + 1, 0, 0], [0, 10**24, 0], [0, 0, 5]], object)
    roots = whitening.largest_roots(whitening.characteristic_polynomial(spark, matrix), 3)
    assert np.allclose(np.abs(whitening.null_vectors(matrix, roots)), np.eye(3))
    x = np.random.default_rng(1).integers(-(2**45), 2**45, (5000, 3))
    exact = x.astype(object)
    assert (whitening._products(x) == exact.T @ exact).all()


def test_characteristic_polynomial_is_exact(spark):
    """Against a recursion over traces, which needs exact divisions."""
    for size in (1, 2, 5, 9):
        x = np.random.default_rng(size).integers(-1000, 1000, (size, size)).astype(object)
        matrix, power, expected = x @ x.T, np.eye(size, dtype=int).astype(object), [1]
        for k in range(1, size + 1):
            product = matrix @ power
            expected.append(-int(product.trace()) // k)
            power = product + expected[-1] * np.eye(size, dtype=int).astype(object)
        assert whitening.characteristic_polynomial(spark, matrix) == expected


@pytest.mark.parametrize("vectors", [[], [None], [[0.5] * 16]])
def test_tables_with_little_to_learn_from(spark, tmp_path, vectors):
    folder = _table(spark, tmp_path, vectors)
    whitened = whitening.whiten_embeddings(spark, folder).collect()
    codes = vector_codes.encode_embeddings(spark, folder).collect()
    assert len(whitened) == (8 if vectors and vectors[0] else 0) and all(r.whitened is None and r.deviation == 0 for r in whitened)
    assert [(r.code, r.error) for r in codes] == ([("00" * 16, 0)] if vectors and vectors[0] else [])


def test_vector_codes(spark, tmp_path):
    vectors, usable = _odd_vectors(32)
    labels = [None if i % 5 == 0 else i % 3 for i in range(len(vectors))]
    rows = vector_codes.encode_embeddings(spark, _table(spark, tmp_path, vectors, labels)).collect()
    x = np.floor(np.array([vectors[i] for i in usable], float) * 256).astype(int).reshape(len(usable), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for _ in range(2):
        for part, book in enumerate(books):
            nearest = ((x[:, part, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest):
                book[entry] = x[nearest == entry, part].sum(axis=0) // (nearest == entry).sum()
    squares = np.stack([((x[:, part, None] - book) ** 2).sum(axis=2) for part, book in enumerate(books)])
    codes, errors = squares.argmin(axis=2).T, squares.min(axis=2).sum(axis=0)
    by_label = defaultdict(int)
    for i, error in zip(usable, errors, strict=True):
        by_label[labels[i]] += int(error)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    assert {tuple(r) for r in rows} == {
        (i, bytes(code.tolist()).hex(), int(error), by_label[labels[i]], digest) for i, code, error in zip(usable, codes, errors, strict=True)}
    assert len(rows) == len(usable)
    assert (vector_codes.decode(rows[0].code, books) * 256 == np.concatenate([b[e] for b, e in zip(books, bytes.fromhex(rows[0].code))])).all()


@pytest.mark.parametrize("spread", [1, 3, 40, 10**6])
def test_nearest_point_with_ties(spread):
    """Few possible places make many points equal or equally near; the first one wins."""
    draw = np.random.default_rng(spread)
    for count in (1, 2, 9, 64, 200):
        points, asked = draw.integers(-spread, spread + 1, (count, 3)), draw.integers(-spread, spread + 1, (500, 3))
        squares = ((asked[:, None] - points) ** 2).sum(axis=2)
        index, square = vector_codes.SearchTree(points).nearest(asked)
        assert (index == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_those_of_the_library(model_file):
    """Pieces strung together at random, runs of one character, and what the model doesn't know."""
    encoder, library, draw = sentence_pieces.PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file), random.Random(9)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    odd = [" ", "  ", "\n", "\t", "é", "𝄞", "甲", "▁", "\x00", "<s>", "<0x41>", "0", "=", " "]
    texts = ["", *(run * n for run in (" ", "a", "=-", "ha", "\n", "𝄞", "0") for n in (1, 2, 3, 14, 15, 17, 33, 1000))]
    for _ in range(4000):
        parts = (draw.choice(pieces).replace("▁", draw.choice([" ", ""])) if draw.random() < 0.8 else draw.choice(odd) for _ in range(draw.randint(1, 20)))
        texts.append("".join(parts))
    assert [encoder.encode(text) for text in texts] == library.encode(texts)


def test_encoded_documents(spark, tmp_path, model_file, monkeypatch):
    """Also in several batches, and with columns whose names are those of results."""
    monkeypatch.setattr(sentence_pieces, "BATCH_CHARACTERS", 50)
    library = SentencePieceProcessor(model_file=model_file)
    texts = [None, "", " ", "Ünï çödé\n\n  and  𝄞", "same words " * 500, "same words " * 500, *(f"text {i}" for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' AS ids", "'b' AS decoded", "1 AS n_tokens")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = set()
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in (",".join(map(str, ids)), library.decode(ids))]
        expected.add((doc_id, len(ids), *digests))
    assert {tuple(r) for r in sentence_pieces.encode_documents(spark, str(tmp_path)).collect()} == expected
    decoded = {r.doc_id: r.decoded for r in sentence_pieces.encode_table(docs, model_file).collect()}
    assert decoded == {doc_id: text or "" for doc_id, text in enumerate(texts)}
    assert sentence_pieces.encode_table(docs.limit(0), model_file).count() == 0
