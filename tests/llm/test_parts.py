"""Parts of the corpus operators that the whole jobs do not show."""

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from relata.llm import language, line_quality, pii, secret_scan, simhash, spotsigs, warc
from relata.llm.graph import component_roots
from relata.llm.lexicon import Lexicon, compile_lexicon


def test_similar_fingerprints_match_brute_force(spark):
    rng = random.Random(3)
    sets = [sorted({rng.randrange(60) for _ in range(rng.randrange(5, 25))}) for _ in range(60)]
    sets += [sorted(set(s) ^ {99}) for s in sets[:25]] + [sets[0], []]
    rows = [(i, bytearray(np.array(s, ">u4").tobytes())) for i, s in enumerate(sets)]
    pairs, members = spotsigs.similar_fingerprints(spark.createDataFrame(rows, "id long, print binary"), "id", "print", 0.8)
    classes = {}
    for i, s in enumerate(sets):
        classes.setdefault(tuple(s), i)
    assert {(r["id"], r["class_id"]) for r in members.collect()} == {(i, classes[tuple(s)]) for i, s in enumerate(sets)}
    expected = {frozenset((i, j)) for a, i in classes.items() for b, j in classes.items()
                if i < j and a and b and len({*a} & {*b}) >= 0.8 * len({*a} | {*b})}
    found = [frozenset((r["left_id"], r["right_id"])) for r in pairs.collect()]
    assert expected and set(found) == expected and len(found) == len(expected)


def test_text_without_anchors_is_described_throughout():
    words = [f"słowo{i}" for i in range(100)]
    whole = spotsigs.signatures(" ".join(words))
    for at in range(100):
        edited = spotsigs.signatures(" ".join(words[:at] + ["inne"] + words[at + 1:]))
        assert 0.9 < spotsigs.overlap(whole, edited) < 1
    assert spotsigs.overlap(whole, spotsigs.signatures(" ".join(words[:2] + words[50:]))) < 0.6


def test_fingerprint_columns(spark):
    texts = [None, "", " \n", "the old house by the river", "the old house by the river", "42"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    own = spotsigs.fingerprint(F.col("text"))
    rows = df.select("id", own.alias("p"), spotsigs.likeness(own, spotsigs.fingerprint(F.lit(texts[3]))).alias("l")).orderBy("id").collect()
    assert [bytes(r["p"]) for r in rows] == [spotsigs.signatures(t).astype(">u4").tobytes() for t in texts]
    assert [r["l"] for r in rows] == [0, 0, 0, 1, 1, 0]


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints) for _ in "ab"}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for distance in (1, 2, 3):
        links = simhash.links(spark.createDataFrame(signed, "fp long"), distance)
        roots = {r["node"]: r["root"] for r in component_roots(links).collect()}
        for (a,) in signed:
            for (b,) in signed:
                if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() <= distance:
                    assert roots[a] == roots[b]


def test_component_roots_follow_a_long_chain(spark):
    chain = spark.range(60).select("id", (F.col("id") + 1).alias("other"))
    assert {r["root"] for r in component_roots(chain).collect()} == {0}


def test_lexicon_holds_exactly_its_words(tmp_path):
    rng = random.Random(1)
    words = {bytes(rng.choice(b"abc\xc3") for _ in range(rng.randrange(1, 7))): [rng.randrange(9)] * rng.randrange(4)
             for _ in range(500)}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    for word, ids in words.items():
        assert lexicon.get(word) == np.array(ids, np.int32).tobytes()
        for other in (word + b"a", word[:-1], b"z" + word):
            assert (lexicon.get(other) is None) == (other not in words)


def test_common_lines_deplete_documents(spark):
    menu = "home products contact imprint and other pages of this site"
    body = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"{menu}\n{body} {i}", "a") for i in range(6)]
    rows += [(10, "\n".join([menu.upper()] * 6), "a"), (11, "\n".join([menu] * 6), "b"), (12, rows[0][1], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in line_quality.quality(docs, max_documents=6).collect()}
    assert found[0]["common_chars"] == len(menu.replace(" ", "")) == found[12]["common_chars"]
    assert found[0]["kept"] and found[11]["common_chars"] == 0
    assert found[10]["common_chars"] == 6 * len(menu.replace(" ", "")) and not found[10]["kept"]


def test_boilerplate_lines_are_removed(spark):
    rows = [(i, f"Own line {i}\n\n  Home | ABOUT\nmore of {i}\nhome |about", "a", "x") for i in range(12)]
    rows += [(20 + i, "copied line\nagain", "a", "x") for i in range(9)]  # copies make no line common
    rows += [(40, "Home | About\nelsewhere", "b", "x"), (41, None, "a", "x"), (42, "", None, "x"), (42, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, common string")
    found = line_quality.remove_boilerplate(docs)
    assert found.columns == docs.columns
    want = [(i, f"Own line {i}\n\nmore of {i}", *r) if i < 12 else (i, t, *r) for i, t, *r in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    menu = "\n".join(f"menu entry {i} of this site with a long label" for i in range(40))

    def verdicts(times):
        # Every fourth document is mostly menu, the others have lines of their own.
        rows = [(i, (menu if i % 4 == 0 else f"start {i}") + "\n" + " ".join(f"w{i}x{k}" for k in range(60)), "a")
                for i in range(48 * times)]
        found = line_quality.quality(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        return {(r["doc_id"] % 4 == 0, r["kept"], r["common_chars"]) for r in found.collect()}
    assert verdicts(1) == verdicts(10) == {(True, False, len(menu.replace(" ", "").replace("\n", ""))), (False, True, 0)}


def test_field_labels_held_out_lines():
    # Made-up values, none of them in the training table.
    model = pii.train()
    text = "lorem 7302845519283746 ipsum\nring (312) 555-0199 today\nversion 5.2 of 2011\nit took 300 days"
    (_, added), = pii.find_spans([text], model)
    assert [(text[a:b], kind) for a, b, kind in added][:1] == [("7302845519283746", "card")]
    assert all(end <= text.index("version") for _, end, _ in added)


def test_long_runs_are_labelled_without_cuts(monkeypatch):
    model = pii.train()
    card = "4111 1111 1111 1112"  # made up, with a wrong check digit
    texts = [" ".join([*(["lot7", "box"] * 103)[:n], card, *["lot7", "box"] * 120]) for n in range(185, 206)]
    parted = pii.find_spans(texts, model)
    for text, (_, added) in zip(texts, parted):
        assert (text.index(card), text.index(card) + len(card), "card") in added
    monkeypatch.setattr(pii, "_LONGEST", 10_000)
    assert pii.find_spans(texts, model) == parted


def test_masking_keeps_the_rest_of_the_text(spark):
    df = spark.createDataFrame([("write a@b.example now",), (None,), ("",)], "text string")
    assert [r[0] for r in df.select(pii.mask(F.col("text"), pii.train())).collect()] == ["write [email] now", None, ""]


def test_random_strings_are_told_from_identifiers(spark):
    samples = secret_scan.labelled_samples(spark, 1500).withColumn("held_out", F.xxhash64("sample") % 3 == 0)
    model = secret_scan.train(samples.where("not held_out").drop("held_out"))
    right = samples.where("held_out").select(
        ((secret_scan.randomness(F.col("sample"), model) >= 0.25) == F.col("secret")).cast("double").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.98


def test_random_strings_are_found_between_words(spark):
    # Made-up tokens, none of them a real credential.
    rng = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    path = "/customer/documents/download/report/"
    rows, expected = [(-1, path * 9)], {-1: []}
    for i in range(60):
        one, two = ("".join(rng.choices(signs, k=rng.randrange(20, 33))) for _ in "ab")
        text = f"see {path}{one}{path}{two}/page now"
        rows.append((i, text))
        expected[i] = [(text.index(t), text.index(t) + len(t)) for t in (one, two)]
    model = secret_scan.train(secret_scan.labelled_samples(spark))
    found = secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: [(s["start"], s["end"]) for s in r["added"]] for r in found} == expected


def test_automaton_accepts_exactly_the_substrings():
    words = [b"banana", b"bandana", b"ananas"]
    steps = language.suffix_automaton(words)
    inside = {(b" %b " % w)[i:j] for w in words for i in range(8) for j in range(i + 1, 10)}

    def accepts(part):
        state = 0
        for byte in part:
            if (state := steps.get(state | byte)) is None:
                return False
        return True
    assert all(map(accepts, inside))
    assert not any(map(accepts, [b"bananas", b"nd ", b"aa", b"x"]))


def test_copies_take_one_place_among_labelled_texts(spark):
    texts = [(f"word{chr(97 + i)} line{chr(98 + i)}", "en") for i in range(20)]
    once, often = (spark.createDataFrame(texts * n, "text string, lang string") for n in (1, 30))
    assert language.train(often, "text", "lang", texts_per_language=100) == language.train(once, "text", "lang")


def test_chunks_rebuild_long_payloads(spark, tmp_path):
    page = "ä<p>" * 5000
    df = spark.createDataFrame([(1, "http://example.com/", page), (2, None, page), (3, "u", "")],
                               "page_id long, url string, html string")
    archives = warc.write_archives(df, str(tmp_path / "out"))
    chunks = [r for r in warc.read_chunks(archives, chunk_bytes=4096).collect() if r["record_id"] == "<urn:page:1>"]
    chunks.sort(key=lambda r: r["chunk_no"])
    assert len(chunks) == 7 and b"".join(r["data"] for r in chunks) == page.encode()
    half = b"".join(r["data"] for r in chunks[:3])
    assert warc.b32encode(hashlib.sha1(half).digest()).decode() == chunks[2]["digest_so_far"]
    data = b"".join(gzip.decompress((tmp_path / "out" / r["path"].rpartition("/")[2]).read_bytes()) for r in archives.collect())
    assert data.count(b"WARC/1.1\r\n") == 3 and b"WARC-Refers-To: <urn:page:1>" in data
