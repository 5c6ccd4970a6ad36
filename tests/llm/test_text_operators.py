"""Each text operator against a plain recomputation over small documents, and on an empty table."""

import hashlib
import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickyield.llm import edit_prints, host_rules, mixing, packing, quality_model, repeats, simhash, surrogates, token_files, url_filter
from clickyield.llm.components import components
from clickyield.llm.word_tokenizer import WordTokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def same_rows(a, b):
    assert sorted(map(repr, a)) == sorted(map(repr, b))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_gives_the_ids_of_whole_texts(name, texts):
    words = WordTokenizer(vocabulary(name), max_pieces=50)
    rng = np.random.default_rng(1)
    noise = ["".join(map(chr, rng.choice([9, 10, 32, 39, 115, *range(0x250)], 80))) for _ in range(200)]
    for text in [t or "" for t in texts] + noise:
        assert words.encode(text) == words.encode_whole(text)


@pytest.mark.parametrize("change", [
    {"pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": True, "trim_offsets": True, "use_regex": True}},
    {"pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Digits", "individual_digits": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
    ]}},
    {"normalizer": {"type": "NFC"}},
    {"truncation": {"direction": "Right", "max_length": 5, "strategy": "LongestFirst", "stride": 0}},
    {"added_tokens": [{"id": 50256, "content": "shared", "single_word": False, "lstrip": False, "rstrip": False, "normalized": True, "special": False}]},
])
def test_word_tokenizer_follows_other_vocabulary_files(change, texts, tmp_path):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        settings = json.load(file)
    path = tmp_path / "changed.json"
    path.write_text(json.dumps(settings | change | {"post_processor": None}), encoding="utf-8")
    words, plain = WordTokenizer(str(path)), Tokenizer.from_file(str(path))
    plain.no_truncation()
    for text in [*texts[3:], "e\u0301 1234 shared", " 12 unshared 3"]:
        assert words.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_elias_fano_selects_every_value():
    for n in (1, 2, 513, 5000):
        values = np.cumsum(np.random.default_rng(n).integers(0, 900, n))
        index = token_files.EliasFano.encode(values)
        assert (index.select(np.arange(n)) == values).all()


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    want, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        want.append((r.doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    for i, (table, rows) in enumerate([(docs, want), (nothing, [])]):
        folder = str(tmp_path / str(i))
        token_files.write_token_files(table, folder, vocabulary("byte_bpe_50k.json"), 2, shard_ids=500)
        same_rows(map(tuple, token_files.read_token_files(spark, folder).collect()), rows)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "u long, v long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def plain_fingerprint(text):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, nothing):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    same_rows(map(tuple, simhash.near_duplicate_groups(docs).collect()), [(d, f"{f:016x}", least[g]) for (d, f), g in zip(rows, group)])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicate_groups(nothing).count() == simhash.keep_one_of_each_group(nothing).count() == 0


def test_near_fingerprints_link_in_any_half(spark):
    flips = [(), (0,), (63,), (1, 2), (40, 41), (3, 50), (1, 2, 3), (5, 40, 60)]
    base = 0x0F0F_1234_5678_9ABC
    prints = {base ^ sum(1 << b for b in f) for f in flips}
    signed = lambda f: f - (1 << 64) if f >> 63 else f
    got = simhash.links(spark.createDataFrame([(signed(f),) for f in prints], "fingerprint long")).collect()
    want = {frozenset(map(signed, (a, b))) for a in prints for b in prints if a != b and (a ^ b).bit_count() <= 2}
    assert {frozenset(r) for r in got} == want


def test_mixed_sources_meet_their_targets(docs, nothing):
    rows = mixing.mix_report(docs).collect()
    same_rows(rows, mixing.mix_report(docs).collect())
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    for target in {r.target for r in rows}:
        own = [r for r in rows if r.target == target]
        assert abs(sum(r.taken for r in own) - target) <= max(r.size for r in own)
    assert sum({(r.source_size, r.target): r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text or "")) for r in mixed.collect()) == sum(r.taken for r in rows)
    assert mixing.mix_report(nothing).count() == mixing.mix(nothing).count() == 0


def test_url_rules_and_reputation(spark):
    bad = "http://bad.example.net/x"
    pages = [(i, bad, True) for i in range(40)] + [(100 + i, "https://good.example.net/y?z", False) for i in range(400)]
    pages += [(1, "http://A.com/de/1#x", None), (2, "http://x.example.org/en/12", None), (3, "ftp://u.org/en", None), (4, None, None), (5, "nothing", None)]
    rules = [("allow", "org/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    table = spark.createDataFrame(pages, "page_id long, url string, bad boolean")
    got = url_filter.judge_urls(table, rules, F.col("bad")).collect()
    verdicts = {(r.host, r.path, r.rule, r.verdict) for r in got}
    assert len(got) == len(pages) and verdicts == {
        ("bad.example.net", "/x", None, "block"), ("good.example.net", "/y", None, "allow"), ("a.com", "/de/1", "com/de/", "block"),
        ("x.example.org", "/en/12", "example.org/en/1", "block"), ("u.org", "/en", "org/", "allow"), ("", "", None, "allow"),
    }
    assert url_filter.judge_urls(table.limit(0), rules, F.col("bad")).count() == 0


def test_pages_are_labelled_by_the_quality_of_their_text(spark):
    html = '<head><title>T</title></head><nav>menu</nav><p class="a">One &amp;lt; two<br>three</p><script>x = "</p>"</script><P>four</P><!-- no --><footer>f</footer>'
    shown = spark.range(1).select(url_filter.visible_text(F.lit(html)))
    assert shown.first()[0].split() == ["One", "&lt;", "two", "three", "four"]
    good = lambda i: " ".join(f"word{(i * 31 + j * j) % 701}," for j in range(50))
    poor = lambda i: f"{good(i)[:20]} | # " * 12
    docs = spark.createDataFrame([(i, good(i) if i % 3 else poor(i)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, quality int")
    rows = [(i, f"http://h/{i}", f"<nav>| # | #</nav><p>{poor(i) if i % 2 else good(i)}</p>") for i in range(1000, 1040)] + [(1, None, None), (1, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_filter.with_outcomes(pages, docs, labels).collect()
    same_rows(map(tuple, got), [(i, url, None if html is None else i % 2 == 1) for i, url, html in rows])
    assert {r.bad for r in url_filter.with_outcomes(pages, docs, labels.limit(0)).collect()} == {False, None}


def test_quality_model_on_held_out_rows(spark, docs, nothing):
    good = lambda i: " ".join(f"word{(i * 31 + j * j) % 701}," for j in range(50))
    rows = [(i, good(i) if i % 3 else f"{good(i)[:20]} | # " * 12) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows], "doc_id long, quality int")
    scores = quality_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in scores if r.held_out]
    assert len(held) > 50 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scores)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.97
    odd = quality_model.score_documents(docs, labels.limit(0)).collect()
    assert len(odd) == docs.count() and all(r.score == 0.5 for r in odd)
    assert quality_model.score_documents(nothing, labels).count() == 0


def without_repeated_strings(docs):
    """What repeats.without_repeats should give, from every string of the corpus."""
    bodies = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i : i + 200] for _, b in bodies for i in range(len(b) - 199))
    for doc_id, b in bodies:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        yield doc_id, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept


def test_repeated_strings_go(docs, nothing):
    same_rows(map(tuple, repeats.without_repeats(docs).collect()), without_repeated_strings(docs))
    assert repeats.without_repeats(nothing).count() == 0


def test_repeated_strings_go_from_copies_with_edits_at_any_distance(spark):
    rng = np.random.default_rng(3)
    text = "".join(rng.choice(list("abcdefgh é"), 3000))
    rows = [(0, text)]
    for i in range(1, 60):
        copy = list(text)
        for at in rng.integers(0, len(copy), 12):
            copy[at] = "XYZ"[i % 3]
        rows.append((i, "".join(copy)))
    edited = spark.createDataFrame(rows, "doc_id long, text string")
    want = list(without_repeated_strings(edited))
    assert any(0 < removed < size for _, size, removed, *_ in want)
    same_rows(map(tuple, repeats.without_repeats(edited).collect()), want)


def test_rule_counts(docs, nothing):
    def plain(text):
        text = text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        n = Counter(windows)
        covered = len({j for i, w in enumerate(windows) if n[w] > 1 for j in range(i, i + 8)})
        failed = len(words) < 20 or 100 * covered > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered, failed

    same_rows([tuple(r)[:7] for r in host_rules.judge_documents(docs).collect()], [(r.doc_id, *plain(r.text)) for r in docs.collect()])
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and kept.count() == host_rules.judge_documents(docs).where("kept").count()
    assert host_rules.judge_documents(nothing).count() == host_rules.keep_good_documents(nothing).count() == 0


def test_bad_hosts_are_rejected_and_small_ones_spared(spark):
    hosts = [("bad", 500, 480), ("fine", 5000, 100), ("other", 3000, 90), ("tiny", 1, 1)]
    got = host_rules.host_verdicts(spark.createDataFrame(hosts, "host string, n long, failed long")).collect()
    assert {r.host for r in got if r.rejected} == {"bad"}


def test_edits_keep_fingerprints_alike(docs, nothing):
    order = sorted(docs.collect(), key=lambda r: (r.doc_id is None, -(r.doc_id or 0), len(r.text or ""), r.text or ""))
    got = edit_prints.compare_neighbours(docs).collect()
    digests = [hashlib.sha256(edit_prints.edited(r.text, order[(i + 1) % len(order)].text).encode()).hexdigest() for i, r in enumerate(order)]
    assert len(got) == len(order)
    assert len({r.edited_sha256 for r in got} & set(digests)) >= len(set(digests)) - 2  # null and empty texts of one id may swap
    rng = np.random.default_rng(2)
    text = "".join(map(chr, rng.integers(97, 123, 3000)))
    a, b, c, d = edit_prints.fingerprints([text, text[:1500] + "x" + text[1501:], text, text[::-1]])
    assert (a == c).all() and edit_prints.likeness(a, b) > 0.8 > 0.1 > edit_prints.likeness(a, d)
    assert edit_prints.compare_neighbours(nothing).count() == 0


def test_fingerprints_equal_a_plain_walk():
    """Step by step, for texts of one piece."""
    moves, records = edit_prints._shared()
    rng = np.random.default_rng(8)
    texts = ["a", "é日本 x", *("".join(map(chr, rng.integers(97, 123, n))) for n in (30, 700))]
    for text, got in zip(texts, edit_prints.fingerprints([*texts, "other " * 5000])):
        x = [(ord(c) * 0x9E3779B1 % 2**32) % 255 + 1 for c in text] + [0] * 4
        path = [0]
        while path[-1] < len(text):
            path.append(path[-1] + int(moves[(len(path) - 1) % len(moves)][x[path[-1]]]))
        steps = max(1, len(path) - 1)
        for sample, record in zip(got, records):
            place, gram = path[max(r for r in record if r < steps)], 0
            for c in x[place : place + 4]:
                gram = (gram * 0x01000193 + c) % 2**32
            assert sample == gram * 0x9E3779B1 % 2**32 >> 24


def test_long_texts_are_walked_in_pieces():
    rng = np.random.default_rng(9)
    text = "".join(map(chr, rng.integers(97, 123, 400_000)))
    changed = text[:1000] + "put in " * 30 + text[1000:]
    a, b, c, d = edit_prints.fingerprints([text, changed, "z" * 200_000, text[::-1]])
    assert edit_prints.likeness(a, b) > 0.9 and edit_prints.likeness(a, d) < 0.1
    assert (edit_prints.fingerprints([text])[0] == a).all() and (edit_prints.fingerprints(["z" * 200_000])[0] == c).all()


def test_near_texts_share_a_group(spark):
    rng = np.random.default_rng(3)
    texts = ["".join(map(chr, rng.integers(97, 123, 800))) for _ in range(6)]
    texts += [texts[0][:400] + "0123456789" + texts[0][410:], texts[2], texts[0][:700] + "#" + texts[0][701:]]
    prints = [(i, bytearray(p.tobytes())) for i, p in enumerate(edit_prints.fingerprints(texts))]
    got = edit_prints.with_groups(spark.createDataFrame(prints, "doc_id long, fingerprint binary")).collect()
    assert {r.doc_id: r.near_group for r in got} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 0, 7: 2, 8: 0}


@pytest.mark.parametrize("limits", [{}, {"common": 3, "block": 4}])
def test_every_near_pair_is_linked(spark, limits):
    """Against a comparison of all pairs; the fingerprints are made up."""
    rng = np.random.default_rng(11)

    def changed(sample, places):
        sample = sample.copy()
        sample[places] += rng.integers(1, 256, len(places), dtype=np.uint8)
        return sample

    rows = []
    for _ in range(30):
        # Two that differ in 25 samples, one in every band of five, and two that differ in one more.
        start = rng.integers(0, 256, 128, dtype=np.uint8)
        rows += [start, changed(start, np.arange(0, 125, 5))]
        start = rng.integers(0, 256, 128, dtype=np.uint8)
        rows += [start, changed(start, np.arange(0, 126, 5))]
    for n in (12, 20, 40):
        # Many around one centre, most of them linked to a few others only.
        centre = rng.integers(0, 256, 128, dtype=np.uint8)
        rows += [changed(centre, rng.choice(128, rng.integers(8, 22), replace=False)) for _ in range(n)]
    prints = np.array(rows)
    near = (prints[:, None] == prints).sum(axis=2) >= 103
    group = np.arange(len(rows))
    while (group != (lower := np.where(near, group, len(rows)).min(axis=1))).any():
        group = lower
    made = spark.createDataFrame([(i, bytearray(p.tobytes())) for i, p in enumerate(prints)], "doc_id long, fingerprint binary")
    got = {r.doc_id: r.near_group for r in edit_prints.with_groups(made, **limits).collect()}
    assert got == dict(enumerate(group.tolist()))


def test_packed_sequences(docs, nothing):
    got = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=256).toPandas()
    places = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, s in places:
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= 256
    assert places.ngroups <= -(-got.length.sum() // 256) + 2
    assert packing.pack_documents(nothing, vocabulary("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("score", ["residual", "dot"])
def test_best_fit_respects_every_capacity(score):
    lengths = np.random.default_rng(4).integers(1, 100, 500)
    bins, offsets = packing.best_fit(lengths, 100, 4, 6000, score)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and ((own**2).sum() <= 6000 or len(own) == 1)


def test_surrogates_keep_kind_and_reference(spark, docs, nothing):
    # Invented personal data; the card number is a published test number.
    rows = [
        (1, "Jo.Doe@Mail.example.com or jo.doe@mail.example.com, +1 (651) 555-8500 from 10.0.0.1; 4111 1111 1111 1111"),
        (2, "Mr. John Smith met Mrs Smith. JO.DOE@MAIL.EXAMPLE.COM " + "0123456789abcdef" * 2),
        (2, "plain text of 2024"),
    ]
    got = {r.text: r for r in surrogates.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    one, two = (next(t for t in got if got[t].n_replaced == n) for n in (5, 4))
    mails = re.findall(r"\S+@[\w.]+", one + " " + two)
    assert "plain text of 2024" in got and len({m.lower().rstrip(",") for m in mails}) == 1 and mails[0].endswith(".com")
    assert not re.search(r"(?i)jo\.doe|555-8500|10\.0\.0\.1;|4111 1111|smith|0123456789abcdef", one + two)
    names = re.match(r"Mr\. \w+ (\w+) met Mrs (\w+)\.", two)
    assert names[1] == names[2] and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+; (\d{4} ){3}\d{4}$", one)
    assert surrogates.with_surrogates(docs, "key").drop("n_replaced").exceptAll(docs).count() == 0
    assert surrogates.with_surrogates(nothing, "key").count() == 0


def test_different_values_stay_different(spark):
    values = spark.range(3000).select(F.format_string("555-%03d-%04d", F.col("id") % 10, F.col("id")).alias("value"))
    made = surrogates.surrogate_table(values, "key")
    assert made.select("surrogate").distinct().count() == 3000 and made.join(values.withColumnRenamed("value", "surrogate"), "surrogate").count() == 0


def test_surrogates_never_run_out(spark):
    # Invented: every number of one short format, every one-letter address of a host, and very many surnames.
    phones = spark.range(10_000).select(F.format_string("+1 %02d %02d", F.floor(F.col("id") / 100), F.col("id") % 100).alias("value"))
    mails = spark.range(26).select(F.concat(F.char(97 + F.col("id")), F.lit("@x.org")).alias("value"))
    made = surrogates.surrogate_table(phones.union(mails), "key")
    assert made.count() == made.select("surrogate").distinct().count() == 10_026
    assert made.join(phones.withColumnRenamed("value", "surrogate"), "surrogate").isEmpty()
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    people = spark.range(140_000).select(F.concat(F.lit("Mr Q"), letters).alias("text"))
    assert surrogates.with_surrogates(people, "key").select("text").distinct().count() == 140_000


def test_names_are_replaced_wherever_they_are_mentioned(spark):
    # Invented people.
    rows = [
        ("Mr. John Smith came. Smith said that John left, as SMITH's Smithson did.",),
        ("Mrs Smith and Mr Brown saw a brown dog. Brown dogs bark, said Brown.",),
        ("Госпожа Иванова пришла. Иванова ушла.",),
        ("Herr Groß kam. GROSS ging.",),
        ("Smith without a form of address",),
    ]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id int, text string")
    one, two, three, four, five = (r.text for r in surrogates.with_surrogates(docs, "key").orderBy("id").collect())
    first, last = re.match(r"Mr\. (\w+) (\w+) came", one).groups()
    assert one == f"Mr. {first} {last} came. {last} said that {first} left, as {last.upper()}'s Smithson did."
    brown = re.search(r"Mr (\w+)", two)[1]
    assert two == f"Mrs {last} and Mr {brown} saw a brown dog. Brown dogs bark, said {brown}."
    woman, man = re.match(r"Госпожа (\w+ова)", three)[1], re.match(r"Herr (\w+)", four)[1]
    assert three == f"Госпожа {woman} пришла. {woman} ушла." and four == f"Herr {man} kam. {man.upper()} ging."
    assert five == rows[4][0] and not {first, last, brown, man} & {"John", "Smith", "Brown", "Groß"}
