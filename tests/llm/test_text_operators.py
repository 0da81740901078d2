"""Text operators on small made-up rows, odd ones included, against brute force or exact round trips."""

from __future__ import annotations

import io
import os
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm import (
    benchmark_decontamination,
    chat_format,
    license_scan,
    main_text,
    near_duplicates,
    quality_rules,
    source_mixing,
    token_counts,
    token_files,
    web_archives,
)
from tillroll.llm.shared_files import file_system, new_folder

PROSE = " ".join(f"word{k} and{k % 7}" for k in range(60))  # made up for the test
DOCS = "doc_id long, text string, source string, extra string"


def saved(spark, scratch, rows, schema, name):
    """Rows as a table read from files."""
    path = os.path.join(scratch, f"{name}-{len(os.listdir(scratch))}")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def docs(spark, scratch):
    rows = [
        (1, PROSE, "a", "x"),
        (2, PROSE.upper(), "a", None),  # equal but for case
        (3, PROSE + " one more", "b", "x"),
        (4, "other " + " ".join(f"thing{k}" for k in range(80)), None, "x"),
        (4, "same id, another text", "b", "x"),
        (5, None, "b", "x"),
        (6, "", "c", "x"),
        (7, " \n\t ", "c", "x"),
        (None, "no id but words", "c", "x"),
        (8, "long " * 30_000, "c", "x"),
    ]
    return saved(spark, scratch, rows, DOCS, "docs")


def components(rows, size, percent):
    """Number of shingles and smallest linked id of each document, by comparing all pairs that share a shingle."""
    sets = {}
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})))
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    top, holders = {doc: doc for doc in sets}, {}

    def root(doc):
        while top[doc] != doc:
            doc = top[doc]
        return doc

    for doc in sorted(sets):
        shared = {}
        for shingle in sets[doc]:
            for other in holders.setdefault(shingle, []):
                shared[other] = shared.get(other, 0) + 1
            holders[shingle].append(doc)
        for other, n in shared.items():
            if 100 * n >= percent * (len(sets[doc]) + len(sets[other]) - n):
                a, b = root(doc), root(other)
                top[max(a, b)] = min(a, b)
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def test_near_duplicates_of_a_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.document_components(spark, folder).collect()}
    assert got == components(rows, 4, 80)


def test_pages_of_one_template(spark, scratch, monkeypatch):
    """Texts that are alike but not enough fill whole buckets; the few true copies among them are found."""
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 50)
    frame = " ".join(f"t{k}" for k in range(300))
    rows = [(k, f"{frame} " + " ".join(f"own{k}x{n}" for n in range(90))) for k in range(400)]
    rows += [(1000 + k, rows[k][1] + " and more") for k in range(0, 400, 40)]
    docs = saved(spark, scratch, rows, "doc_id long, text string", "template")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {doc: doc % 1000 for doc, _ in rows}


def test_columns_may_have_any_name(spark, scratch):
    names = ["_place", "_text", "_row", "place", "row", "class", "bucket", "failures", "label"]
    rows = [(k, PROSE if k < 3 else f"{PROSE} " * k, *[f"{n}{k}" for n in names]) for k in range(5)]
    docs = saved(spark, scratch, rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names), "names")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} < {tuple(r) for r in rows}
    assert kept.where("doc_id < 3").count() == 1
    ledger = quality_rules.rule_ledger(docs).orderBy("doc_id").collect()
    assert [r["_text"] for r in ledger] == [f"_text{k}" for k in range(5)]


def test_short_benchmark_items_are_found_word_for_word(spark, scratch):
    items = saved(spark, scratch, [(1, "Quo vadis"), (2, "one two three four"), (3, "alone")], "item_id long, text string", "items")
    rows = [(1, "they ask quo vadis again"), (2, "quo then vadis"), (3, "zero one two three four five"), (4, "one two four alone")]
    docs = saved(spark, scratch, rows, "doc_id long, text string", "asked")
    found = benchmark_decontamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in found} == {(1, 1, 2, 2, 3), (3, 2, 4, 1, 4)}
    assert benchmark_decontamination.drop_leaks(docs, items).count() == 4


def test_near_duplicates(docs):
    got = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got[(1, 116)] == got[(2, 116)][:1] + (True,) == (1, True)
    assert got[(3, 118)] == (1, False)
    assert got[(5, 0)] == (5, True) and got[(6, 0)] == (6, True) and got[(7, 0)] == (7, True)
    assert got[(8, 1)] == (8, True) and got[(None, 1)] == (None, True)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_duplicates_are_dropped_where_each_reading_orders_rows_anew(spark):
    def shuffled(batches):
        rows = pa.Table.from_batches(batches)
        yield from rows.take(pa.array(np.random.default_rng().permutation(len(rows)))).to_batches(max_chunksize=len(rows))

    texts = [" ".join(f"t{k}w{n}" for n in range(20)) for k in range(40)]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts + texts[:20]], "text string").coalesce(1)
    kept = near_duplicates.drop_near_duplicates(rows.mapInArrow(shuffled, rows.schema))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_quality_measures_equal_brute_force(docs):
    def brute(text):
        words, places, covered = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}, set()
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        for found in places.values():
            covered |= {k + d for k in found for d in range(3) if len(found) > 1}
        return len(words), sum(map(len, words)), len(covered)

    got = quality_rules.rule_ledger(docs.withColumnRenamed("text", "body"), "body")
    assert sorted((r.n_words, r.word_chars, r.n_repeat_words) for r in got.collect()) == sorted(
        brute(r.text) for r in docs.collect()
    )
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 4}
    alone = {r.rule: (r.rejected, r.rejected_alone) for r in quality_rules.ablation(got, ["few_words", "repeated_words"]).collect()}
    assert alone == {"few_words": (5, 5), "repeated_words": (1, 1)}


def test_chats_read_back(spark):
    # made-up turns that imitate the markers of the template
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "user", None), (1, 2, "assistant", "<||im_sep|>\n"), (None, 0, None, "x")]
    chats = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = chats.select("conv_id", chat_format.read_turns(chats.formatted).alias("t")).collect()
    assert {r.conv_id: [tuple(t) for t in r.t] for r in back} == {
        1: [("user", "<|im_end|>"), ("user", ""), ("assistant", "<||im_sep|>\n")],
        None: [("", "x")],
    }


def test_benchmark_items_are_found_when_edited(spark, docs):
    words = PROSE.split()[20:50]
    words[10] = "changed"
    items = spark.createDataFrame([(7, " ".join(words)), (8, "too short"), (9, None)], "item_id long, text string")
    got = benchmark_decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score, r.first_word, r.last_word) for r in got) == [(d, 7, 28, 20, 49) for d in (1, 2, 3)]
    assert benchmark_decontamination.drop_leaks(docs, items).count() == docs.count() - 3
    assert benchmark_decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_benchmark_items_are_found_in_edited_copies_only(spark):
    def edited(words, step):
        return " ".join(w if k % step else "changed" for k, w in enumerate(words, 1))

    # made up for the test: of the first item only an edited copy exists, of the second also an exact one
    one, two, three = ([f"{name}{k}" for k in range(30)] for name in ("one", "two", "three"))
    added = " ".join(w + " added" * (k % 2) for k, w in enumerate(three))
    texts = ["start " + edited(one, 6), " ".join(two) + " between " * 50 + edited(two, 5), edited(two, 4), added, edited(one, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate((one, two, three))], "item_id long, text string")
    got = benchmark_decontamination.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in got) == [(0, 0, 21), (1, 1, 19), (1, 1, 30), (2, 1, 16), (3, 2, 16)]
    assert [r.doc_id for r in benchmark_decontamination.drop_leaks(docs, items).collect()] == [4]


def test_documents_are_drawn_as_often_as_their_odds_say(spark, scratch):
    lengths = {4: 8, 6: 40, 9: 300}  # binary digits of a size: words of a document
    rows = [(k, "word " * list(lengths.values())[k % 3], "b" if k < 6000 else "a", "") for k in range(9000)]
    sized, plan = source_mixing.mixing_plan(saved(spark, scratch, rows, DOCS, "odds"))
    odds = {(r["source"], r["class"]): r["expected"] for r in plan.collect()}
    copies = source_mixing._copies(sized, plan).groupBy("source", "class").agg({"copies": "avg"}).collect()
    assert len(copies) == len(odds) == 6
    assert all(abs(mean - odds[source, size]) < 0.05 for source, size, mean in copies)
    assert odds["b", 9] / odds["b", 4] == pytest.approx(9 / 4)
    words = source_mixing._copies(sized, plan).selectExpr("source", "target", "size * copies AS taken")
    for r in words.groupBy("source", "target").agg({"taken": "sum"}).collect():
        assert abs(r[2] - r["target"]) <= 300


def test_mix_meets_its_targets(docs):
    sized, plan = source_mixing.mixing_plan(docs)
    targets = {r.source: (r.source_size, r.target) for r in plan.collect()}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    assert all(t <= 3 * s + 1e-6 for s, t in targets.values())
    mix = source_mixing.mix_documents(docs)
    assert mix.columns == docs.columns
    assert sorted(map(str, mix.collect())) == sorted(map(str, source_mixing.mix_documents(docs).collect()))


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = token_files.default_tokenizer()
    got = token_files.read_token_files(token_files.write_token_files(docs, path, new_folder(spark, "tokens"))).collect()
    reader = Tokenizer.from_file(path)
    want = [(r.doc_id, 1 + len(reader.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect()]
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted((i or 0, n) for i, n in want)
    ends = sorted((r.start, r.start + r.n_tokens) for r in got)
    assert [a for a, _ in ends] == [0, *(b for _, b in ends[:-1])]
    ranks = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)) == ranks).all()


def test_reading_token_files_gives_back_the_encoder(tmp_path):
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        encoder = token_files.word_encoder(f.read())
    ids, counts = encoder.encode(pa.array([PROSE, "two words"]), token_files.END_ID)
    path = tmp_path / "file"
    path.write_bytes(b"".join(token_files.pack(ids, counts, pa.array([1, 2]))))
    assert token_files.word_encoder.cache_info().currsize == 1

    batch = pa.RecordBatch.from_pydict({"path": [str(path)], "first_token": [0]})
    (read,) = token_files._documents("doc_id")(iter([batch]))
    assert read.column("n_tokens").to_pylist() == counts.tolist()
    assert token_files.word_encoder.cache_info().currsize == 0


def test_token_counts_equal_greedy_cutting(docs):
    vocabulary = [bytes([b]) for b in range(256)] + [b" w", b"wor", b" word", b"word1", b"and", b" an", b"d1"]
    longest = max(map(len, vocabulary))

    def pieces(word):
        n = 0
        while word:
            word = word[next(k for k in range(longest, 0, -1) if word[:k] in vocabulary and k <= len(word)) :]
            n += 1
        return n

    got = token_counts.count_tokens(docs.where("doc_id != 8"), vocabulary).collect()
    want = [sum(pieces(b" " + w) for w in (r.text or "").encode().split()) for r in docs.where("doc_id != 8").collect()]
    assert sorted(r.n_tokens for r in got) == sorted(want)
    assert token_counts.PieceCounter.build(vocabulary)._long(b"word1" * 40) == pieces(b" " + b"word1" * 40)


def test_licenses(spark):
    rows = [(1, PROSE + "\nreleased under the MIT license!\n" + PROSE), (2, "under the MIT"), (3, None)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.coverage, r.first_word, r.last_word) for r in got] == [(1, "MIT", 1.0, 120, 124)]


@pytest.mark.parametrize("name", ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "GPL-2.0", "GPL-3.0"])
def test_edited_license_texts_are_found_whole(name):
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    words = re.findall("[A-Za-z0-9]+", max((text for key, text in license_scan.TEMPLATES if key == name), key=len))
    edited = [f"changed{k}" if k % 10 == 5 else f"{word} added" if k % 50 == 7 else word for k, word in enumerate(words[:-9])]
    edited += words[-9:]
    text, _ = license_scan.word_hashes(pa.array([f"{PROSE} {' '.join(edited)} {PROSE}"]), license_scan.PUNCTUATION)
    [(found, coverage, first, last)] = index.licenses(text)
    changed = sum(re.fullmatch(r"changed\d+", word) is not None for word in edited)
    assert found == name and coverage == pytest.approx(1 - changed / len(words))
    assert (first, last) == (120, len(text) - 121)
    longest = max(range(len(index.words)), key=lambda k: (index.names[k] == name, len(index.words[k])))
    assert (index.template == longest).sum() < len(words) / 2  # winnowed


def test_short_notices_are_found_after_any_words():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    for k in range(50):
        text = f"word{k} other{k} All rights reserved. more{k} words{k}"  # made up for the test
        words, _ = license_scan.word_hashes(pa.array([text]), license_scan.PUNCTUATION)
        assert list(index.licenses(words)) == [("LicenseRef-all-rights-reserved", 1.0, 2, 4)]


def test_archives_round_trip(spark, scratch):
    rows = [(3, "u", "<p>a</p>"), (1, None, "<p>a</p>"), (2, "a b\r\n", None), (4, "u", ""), (None, "u", "é" * 100_000)]
    pages = saved(spark, scratch, rows, "page_id long, url string, html string", "pages")
    got = web_archives.read_archives(web_archives.write_archives(pages, new_folder(spark, "archives"))).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        1: (8, "response", None), 3: (8, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2),
        None: (200_000, "response", None),
    }


def test_a_page_that_many_urls_share_is_split(spark, scratch, monkeypatch):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    plans, keep = [], web_archives.stored

    def watched(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
        return keep(df)

    monkeypatch.setattr(web_archives, "stored", watched)
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        rows = [(k, f"u{k}", "<p>not found</p>" if k % 2 else f"<p>page {k}</p>") for k in range(4000)]
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(8)
        packages = web_archives.write_archives(pages, new_folder(spark, "archives"))
        got = {r.page_id: r.refers_to for r in web_archives.read_archives(packages).collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == {k: 1 if k % 2 and k > 1 else None for k in range(4000)}
    assert any("skew=true" in plan for plan in plans)


def test_zip64_directory():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:  # more members than a plain directory can count
        for k in range(65_600):
            z.writestr(str(k), str(k))
    source = pa.BufferReader(out.getvalue())
    header, length = web_archives.stored_members(source)["65599"]
    assert web_archives._range(source, web_archives.member_start(source, header), length) == b"65599"


def test_token_ids_equal_those_of_the_library(spark, scratch):
    from tokenizers import Tokenizer

    # two words of 1,024 letters that polynomial hashes modulo 2^64 confuse
    bits = [bin(k).count("1") & 1 for k in range(1024)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    texts = [one, other, f"{other} {one}", None, "", "Hello  world\n\nHello", "é " * 50, PROSE]
    docs = saved(spark, scratch, list(enumerate(texts)), "doc_id long, text string", "tokens")
    path = token_files.default_tokenizer()
    files = token_files.write_token_files(docs, path, new_folder(spark, "tokens")).orderBy("part", "number").collect()
    got = {}
    for file in files:
        store, inner = file_system(file.path)
        with store.open_input_stream(inner) as source:
            ids, counts, doc_ids = token_files.unpack(source.read())
        got |= dict(zip(doc_ids.to_pylist(), (x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1]))))
    library = Tokenizer.from_file(path)
    assert got == {k: [*library.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}


def test_main_text_in_a_wrapper_named_like_a_sidebar():
    long = "The cat is in the house and it was on the mat with a hat for the day, so they say."
    other = "<div class=sidebar>news of the day</div>"
    assert main_text.main_text(f"<div class='has-sidebar'><p>{long}</p>{other}</div><p>x</p>") == f"{long}\n\nx"
    comments = f"<div class=comments><p>{long} No!</p><p>{long} Yes!</p></div>"
    assert main_text.main_text(f"<div><p>{long}</p></div>{comments}") == long


def test_tables_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert quality_rules.keep_good_documents(docs).count() == 0
    assert source_mixing.mix_documents(docs).count() == 0
    files = token_files.write_token_files(docs, token_files.default_tokenizer(), new_folder(spark, "tokens"))
    assert token_files.read_token_files(files).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).count() == 0
    assert web_archives.read_archives(web_archives.write_archives(pages, new_folder(spark, "archives"))).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_format.conversation_digests(turns).count() == 0


def test_main_text():
    long = "The cat is in the house and it was on the mat with a hat for the day, so they say."
    page = f"<nav>menu</nav><article><h1>Head</h1><p>{long}<p>a&amp;b<br>c <b>d</b></article><div class='comments'>no</div><footer>f"
    assert main_text.main_text(page) == f"Head\n\n{long}\n\na&b c d"
    assert main_text.main_text(f"<h2>Head</h2><p>{long}</p><div><a href=x>links</a></div><p>tail") == f"Head\n\n{long}"
    assert main_text.main_text(None) == ""


def test_link_blocks_do_not_drop_undecided_text():
    page = "<p>Kaksi munaa</p><div><a href=x>links and more links</a></div><p>Sekoita hyvin</p>"
    assert main_text.main_text(page) == "Kaksi munaa\n\nSekoita hyvin"


def test_articles_in_marked_wrappers_are_kept():
    long = "The cat is in the house and it was on the mat with a hat for the day, so they say."
    comments = f"<div id=comments><article>{long} No!</article></div>"
    article = f"<article><p>{long}<span class=ad>buy</span><div class=share>share</div></article>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-comments"):
        assert main_text.main_text(f"<p>Site</p><div class='{name}'>{article}{comments}<div>more</div></div>") == long
    assert main_text.main_text(article + comments) == long
    assert main_text.main_text(f"<p>{long}</p><div class=related><article>Read this</article></div>") == long
