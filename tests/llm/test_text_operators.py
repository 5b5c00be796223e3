"""Text operators against the tokenizers library, brute force and held-out labels."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporia.llm import bpe, decontaminate, langid, pii, simhash, tokencount, tokenfile, toxicity
from emporia.llm.texts import load_tokenizer, tokenizer_file

BYTE, WORD = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
DOCS = "doc_id bigint, text string, score string"
#: Made up for the tests: odd white space, marks, case, special strings and long words.
ODD = [None, "", "   ", "a  b <|endoftext|>  c\n\nd", "<|endoftext|>", "It's 12345 o'clock, İstanbul ΣΑΣ",
       "x" * 5000, "aaaa aaa aaaaaaa" * 50, "日本語 👩‍👩‍👧 \x1c\x00", "word " * 3000, "same text", "same text"]


def frame(spark, texts):
    return spark.createDataFrame([(n * 3, t, "clash") for n, t in enumerate(texts)], DOCS)


def test_token_file_equals_the_library(spark, tmp_path):
    out = str(tmp_path / "tokens")
    tokenfile.write_tokens(frame(spark, ODD), out, BYTE, end_id=2, segment_tokens=100)
    found = tokenfile.with_starts(tokenfile.read_tokens(spark, out), out).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(found, ODD, strict=True):
        ids = [*load_tokenizer(BYTE).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_file_of_an_empty_table(spark, tmp_path):
    out = str(tmp_path / "tokens")
    tokenfile.write_tokens(frame(spark, []), out, BYTE)
    assert tokenfile.with_starts(tokenfile.read_tokens(spark, out), out).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 2, 1000], list(range(0, 90_000, 7))])
def test_elias_fano_selects_every_element(values):
    coded = tokenfile.EliasFano.encode(np.array(values, np.int64))
    assert coded.select(0, len(values)).tolist() == values
    assert [int(coded.select(i)[0]) for i in range(len(values))][:300] == values[:300]
    assert coded.select(len(values) // 2, len(values)).tolist() == values[len(values) // 2:]


def test_backtracking_encoder_equals_the_library():
    chooser, library, own = random.Random(1), load_tokenizer(WORD), bpe.codec(WORD)
    texts = [t or "" for t in ODD] + ["".join(chooser.choices("abcdefghinorstü' ", k=chooser.randint(1, 40))) for _ in range(3000)]
    for text, found in zip(texts, library.encode_batch_fast(texts, add_special_tokens=False), strict=True):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == found.ids, text
        assert own.decode(ids).decode() == library.decode(found.ids, skip_special_tokens=False)


def test_encoding_columns_and_back(spark):
    rows = frame(spark, ODD).select(bpe.encoded(F.col("text"), WORD).alias("ids"))
    texts = rows.select(bpe.decoded(F.col("ids"), WORD)).collect()
    assert texts[3][0] == "a</w> b</w> <|endoftext|> c</w> d</w>" and texts[0][0] == ""


def test_token_counts_equal_the_library(spark):
    found = tokencount.count_tokens(frame(spark, ODD), BYTE, block_chars=6000).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_tokens) for r in found] == [
        (len((t or "").encode()), len(load_tokenizer(BYTE).encode(t or "", add_special_tokens=False).ids)) for t in ODD]
    assert tokencount.count_tokens(frame(spark, []), BYTE).count() == 0


def test_languages_of_unseen_texts(spark):
    chooser = random.Random(2)
    words = {"en": "the house and with water thing over", "de": "das haus und mit wasser über nicht", "fr": "la maison et avec de l'eau très"}
    rows = [(n, " ".join(chooser.choices(words[lang].split(), k=12)), lang) for n in range(90) for lang in [list(words)[n % 3]]]
    rows += [(90, None, "en"), (91, "123 ...", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = langid.train(docs.where("doc_id < 60"), tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", "lang", langid.language(F.col("text"), model)).orderBy("doc_id").collect()
    assert all(r.language.lang_pred == r.lang for r in found[60:90])
    assert [tuple(r.language) for r in found[90:]] == [("und", 0.0)] * 2
    empty = langid.train(docs.where("false"), tokenizer_file("piece_bpe_32k.model"))
    assert docs.limit(1).select(langid.language(F.col("text"), empty)).first()[0].lang_pred == "und"


def test_forward_sums_all_segmentations():
    pieces = {"a": 1, "b": 2, "ab": 3, "ba": 4, "aba": 5}
    probs = np.array([[0.01], [0.2], [0.3], [0.1], [0.25], [0.05], [0.0]])
    total = langid.forward(langid.lattice(["aba"], pieces), 3, probs)[-1, 0, 0]
    assert total == pytest.approx(0.2 * 0.3 * 0.2 + 0.1 * 0.2 + 0.2 * 0.25 + 0.05)


def test_long_pieces_of_the_vocabulary_count():
    pieces = langid.load_pieces(tokenizer_file("piece_bpe_32k.model"))
    longest = max((p for p in pieces if langid.MARK not in p), key=len)
    assert len(longest) > 8
    probs = np.zeros((len(pieces) + 2, 1))
    probs[pieces[longest]] = 0.5
    word = f"q{longest}"
    probs[langid.lattice([word], pieces)[0, 0]] = 0.5
    assert langid.forward(langid.lattice([word], pieces), len(word), probs)[-1, 0, 0] == pytest.approx(0.25)


def test_maximal_segments_against_brute_force():
    def split(scores, first):
        best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        # Of equal sums the shortest segment is the maximal one.
        (_, size, start) = max((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
        a, b = -start, -start - size
        return split(scores[:a], first) + [(first + a, first + b)] + split(scores[b:], first + b)

    chooser = random.Random(3)
    for _ in range(300):
        scores = [chooser.choice([-3.1, -1.7, -0.6, 0.9, 2.3, 4.05]) + chooser.random() / 1000 for _ in range(chooser.randint(0, 12))]
        assert [(a, b) for _, a, b in toxicity.segments(np.array(scores))] == split(scores, 0)


def test_toxic_texts_are_told_from_clean_ones(spark):
    chooser, usual = random.Random(4), [f"{a}{b}" for a in "bdfgklmn" for b in ("arom", "elit", "onas", "ipur")]
    rows = []
    for n in range(400):
        words = chooser.choices(usual, k=60)
        if n % 5 == 0:
            words[10:12] = chooser.choices(["vexling", "vexlone", "grubbard"], k=2)  # made-up insults
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    docs = spark.createDataFrame(rows + [(400, None, 0)], "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 300").select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = docs.where("doc_id >= 300").select("toxic", toxicity.toxicity(F.col("text"), model)).collect()
    assert all((r.toxicity.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in found)
    unlabelled = toxicity.train(docs.select("doc_id", "text"), docs.where("false").select("doc_id", "toxic"))
    assert docs.select(toxicity.toxicity(F.col("text"), unlabelled)).first()[0].score == 0.0


def test_words_of_clean_texts_are_no_evidence_where_toxic_texts_are_rare(spark):
    chooser, usual = random.Random(8), [f"{a}{b}" for a in "bdfgklmn" for b in ("arom", "elit", "onas", "ipur")]
    texts = [" ".join(chooser.choices(usual, k=60)) for _ in range(600)] + ["vexling grubbard"] * 3  # made-up insults
    docs = spark.createDataFrame([(n, f"{t} {'x' * (n % 3 + 1)}", int(n >= 600)) for n, t in enumerate(texts)],
                                 "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert not model.weights[np.stack(toxicity.stem_buckets(usual))].any()
    assert toxicity.ToxicityScorer(model).passages(texts[0])[0] == []


def test_fixed_formats_against_plain_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    chooser = random.Random(5)
    for _ in range(5000):
        text = "".join(chooser.choices(["@", ".", "1", "22", "555", "4111", "+", "-", " ", "(", ")", "a", "é", "_"], k=25))
        plain = sorted((m.start(), kind, m.end()) for kind, p in enumerate(patterns) for m in re.finditer(p, text)
                       if pii.valid(kind, m[0]))
        assert pii.fixed_spans(text) == plain, text


def test_personal_data_is_redacted_and_clean_text_stays(spark):
    # Addresses and numbers are made up for the test.
    rows = [f"mail ann{n}@host{n}.example.com or call +1 (555) 555-{1000 + n} from 10.0.0.{n}" for n in range(60)]
    docs = frame(spark, [*rows, "nothing here 12", None, "x" * 100_000 + "@"])
    clean = [r[0] for r in docs.select(pii.redacted(F.col("text"), pii.train(docs))).collect()]
    assert clean[0] == "mail [EMAIL] or call [PHONE] from [IP]"
    assert clean[60:62] == ["nothing here 12", None]
    assert pii.train(docs.where("false")).trees == []


def test_repeated_spans_do_not_crowd_out_other_examples(spark):
    # Addresses and numbers are made up for the test.
    rows = [f"mail ann{n}@host{n}.example.com or call +1 (555) 555-{1000 + n} from 10.0.0.{n}" for n in range(60)]
    judge = pii.train(frame(spark, rows * 50), examples=40)
    assert all(np.isfinite(judge.thresholds[kind]) for kind in (pii.EMAIL, pii.IP, pii.PHONE))


def test_benchmark_items_are_found_in_context(spark):
    chooser = random.Random(6)
    words = [f"w{n}" for n in range(800)]
    items = [" ".join(chooser.choices(words, k=30)) + ". " + " ".join(chooser.choices(words, k=8)) + "." for _ in range(70)]
    filler = lambda: " ".join(chooser.choices(words, k=150))
    texts = [f"{filler()} {items[n].upper()} {filler()}" if n % 2 else filler() for n in range(40)] + [None, "", items[3][:90]]
    tests = spark.createDataFrame([*enumerate(items), (99, None), (98, "yes")], "item_id bigint, text string")
    docs = frame(spark, texts)
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.leaks(docs, tests).collect()) == [(n * 3, n) for n in range(1, 40, 2)]
    kept = decontaminate.without_leaks(docs, tests)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 20
    assert decontaminate.leaks(docs, tests.where("false")).count() == 0


def test_edited_items_count_by_their_whole_text_unless_the_answer_is_marked():
    question, answer = [f"q{n}" for n in range(40)], [f"a{n}" for n in range(8)]
    edited = " ".join([*question, *answer[:3], "other", *answer[4:]])
    find = lambda item: decontaminate.PassageSearcher(decontaminate.ItemIndex([(1, item)])).hits(edited)
    (_, _, *overlaps), = find(f"{' '.join(question)}. {' '.join(answer)}.")
    assert overlaps == [39 / 44] * 2  # the changed word stands in five of the shingles
    assert find(f"{' '.join(question)}. Answer: {' '.join(answer)}.") == []


def test_short_items_and_scripts_without_spaces(spark):
    items = ["Blue whale song", "水の沸点は何度ですか。", "中国的首都是哪里？北京。", "...", "Who? Answer: me"]
    texts = ["the blue whale, song of", "song of a blue whale", "問題：水の沸点は何度ですか。百度です。", "他问中国的首都是哪里，北京。",
             "中国的河流", "who answer me"]
    tests = spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")
    found = decontaminate.leaks(frame(spark, texts), tests).collect()
    assert sorted((r.doc_id // 3, r.item_id) for r in found) == [(0, 0), (2, 1), (3, 2), (5, 4)]


def test_one_document_of_a_group_stays_whatever_the_ids(spark):
    texts = [" ".join(f"{word}{n}" for n in range(50)) for word in ("a", "b", "c")]
    rows = [(7, texts[0]), (7, texts[0]), (5, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(5, texts[0]), (None, texts[1]), (7, texts[2])]


def test_near_duplicates_against_all_pairs(spark):
    chooser = random.Random(7)
    base = [" ".join(chooser.choices([f"t{n}" for n in range(500)], k=300)) for _ in range(20)]
    texts = [*base, *(b.replace(b.split()[40], "changed", 1) for b in base), *base[:5], None, "", " \t "]
    found = simhash.near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()
    prints = [simhash.text_fingerprint(t) for t in texts]
    groups = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= simhash.RADIUS:
                low, high = sorted((groups[a], groups[b]))
                groups = [low if g == high else g for g in groups]
    assert [r.component_id for r in found] == [g * 3 for g in groups]
    assert [r.fingerprint % (1 << 64) for r in found] == prints
