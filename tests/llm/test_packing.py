import numpy as np

from alphapanel.llm import matrices, packing, tokens


def _texts():
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["alpha", "beta", "Gamma,", "ß\n", " "], int(n))) for n in rng.integers(0, 700, 80)]
    return texts + [None, "", texts[0], "long " * 5000]


def test_cut_is_lossless_and_only_the_first_piece_is_short():
    for length in (1, 1023, 1024, 1025, 5000):
        parts = tokens.cut(length, 1024)
        assert parts[0][0] == 0 and parts[-1][1] == length
        assert all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
        assert all(stop - start == 1024 for start, stop in parts[1:])


def test_capacity_tree_finds_the_tightest_room():
    rng = np.random.default_rng(1)
    for _ in range(50):
        tree, free = matrices.CapacityTree(100), rng.integers(0, 101, 8).tolist()
        for k, f in enumerate(free):
            tree.add(f, k)
        length = int(rng.integers(1, 101))
        room = [f for f in free if f >= length]
        found = tree.take(length)
        assert (found is None) == (not room)
        assert found is None or (found[1] == min(room) and free[found[0]] == found[1])


def test_packed_sequences_hold_every_token_once(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, number int")
    rows = packing.pack_documents(docs, tokens.default_ranks()).collect()
    sequences, documents = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        documents.setdefault(r.doc_id, []).append(r)
    for places in sequences.values():
        places.sort()
        assert [p[0] for p in places] == [sum(q[1] for q in places[:k]) for k in range(len(places))]
        assert sum(p[1] for p in places) <= 1024
    for i, text in enumerate(texts):
        ids = tokens.document_ids(text, tokens.default_ranks())
        parts = sorted(documents[i], key=lambda r: r.piece)
        assert [(r.start, r.start + r.length) for r in parts] == tokens.cut(len(ids), 1024)
        assert all(r.ids_crc32 == tokens.checksum(ids[r.start:r.start + r.length]) for r in parts)
    assert len(sequences) <= len(matrices.best_fit_decreasing([r.length for r in rows], 1024))
    assert packing.pack_documents(docs.limit(0), tokens.default_ranks()).count() == 0


def test_matrices_give_the_documents_back(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for m in matrices.pack_matrices(docs, tokens.default_ranks()).collect():
        ids = np.frombuffer(m.ids, "<u2").reshape(m.n_rows, 1024)
        positions = np.frombuffer(m.position_ids, "<u2").reshape(m.n_rows, 1024)
        for row, place, ends, segments in zip(ids, positions, m.cu_seqlens, m.segments):
            for a, b, segment in zip(ends, ends[1:], segments):
                assert place[a:b].tolist() == list(range(b - a))
                found.setdefault(segment.doc_id, []).append((segment.start, row[a:b].tolist()))
    for i, text in enumerate(texts):
        joined = [t for _, part in sorted(found[i]) for t in part]
        assert joined == tokens.document_ids(text, tokens.default_ranks()).tolist()
    assert matrices.pack_matrices(docs.limit(0), tokens.default_ranks()).count() == 0


def test_ids_are_those_of_the_tokeniser_file():
    from tokenizers import Tokenizer

    from alphapanel.llm import bpe

    library = Tokenizer.from_file(bpe.default_vocabulary())
    for text in ("a <|endoftext|> b", "<|endoftext|>", "<|endoftext", "plain text", ""):
        want = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert tokens.document_ids(text, tokens.default_ranks()).tolist() == want
