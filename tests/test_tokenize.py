import random

import pytest

from exhaustive import Dictionary, tokenize as exhaustive_tokenize
from fixture_lexicon import CHAR_CLASSES, CONNECTIONS, EXPECTED, UNKNOWN, WORDS, fixture_lexicon
from morphspark.operators.tokenize import Mode, explode_tokens, tokenize, tokenize_modes


@pytest.fixture(scope="module")
def lexicon(spark):
    return fixture_lexicon(spark).compile()


@pytest.fixture(scope="module")
def dictionary():
    return Dictionary(
        [(e, s, c, c, cost, pos, base) for (e, s, c, cost, pos, base) in WORDS],
        CONNECTIONS, CHAR_CLASSES,
        [(e, k, c, c, cost, pos) for (e, k, c, cost, pos) in UNKNOWN])


def run(spark, lexicon, texts, mode):
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    rows = tokenize(df, "text", lexicon, mode, "token", ["id"]).collect()
    return {r.id: [(t.surface_form, t.part_of_speech, t.base_form) for t in r.token] for r in rows}


@pytest.mark.parametrize("text,mode,surfaces,cost", EXPECTED)
def test_expected_tokens(spark, lexicon, dictionary, text, mode, surfaces, cost):
    got = run(spark, lexicon, [text], mode)[0]
    assert [t[0] for t in got] == surfaces
    assert got == exhaustive_tokenize(text, dictionary, mode)


def test_reference_sentence_has_twelve_tokens(spark, lexicon):
    got = run(spark, lexicon, ["吾輩わがはいは猫である。名前はまだ無い。"], "NORMAL")[0]
    assert len(got) == 12
    assert got[4] == ("で", "助動詞,*,*,*", "だ")


def random_texts(seed, count):
    # Made-up strings mixing dictionary words, kana, Latin letters, digits,
    # spaces, punctuation and a character outside the Basic Multilingual Plane.
    rng = random.Random(seed)
    pieces = [w[1] for w in WORDS] + ["ス", "パ", "ー", "ク", "ab", "Z", "4", "１", " ", "\n",
                                      "𠮷", "！", "ﾆ", "ゃ", "漢", "字", "・", "é"]
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(count)]


@pytest.mark.parametrize("mode", ["NORMAL", "SEARCH", "EXTENDED"])
def test_matches_exhaustive_search(spark, lexicon, dictionary, mode):
    texts = random_texts(7, 120) + ["", "   ", "。", "、、", "関西国際空港関西国際空港"]
    got = run(spark, lexicon, texts, mode)
    for i, text in enumerate(texts):
        assert got[i] == exhaustive_tokenize(text, dictionary, mode), text
        assert "".join(t[0] for t in got[i]) == text


def test_null_text_dropped_and_repeats_kept(spark, lexicon):
    df = spark.createDataFrame([(1, "猫"), (2, None), (3, "猫"), (4, "")], "id bigint, text string")
    rows = sorted(tokenize(df, "text", lexicon).collect())
    assert [r.id for r in rows] == [1, 3, 4]
    assert [len(r.token) for r in rows] == [1, 1, 0]


def test_numeric_text_is_tokenized_as_decimal(spark, lexicon):
    df = spark.createDataFrame([(1, 12345), (2, -7)], "id bigint, n bigint")
    rows = dict((r.id, [t.surface_form for t in r.token]) for r in tokenize(df, "n", lexicon).collect())
    assert rows == {1: ["12345"], 2: ["-", "7"]}


def test_supplementary_character_is_one_token(spark, lexicon):
    got = run(spark, lexicon, ["𠮷"], "EXTENDED")[0]
    assert [t[0] for t in got] == ["𠮷"]


def test_flat_positions(spark, lexicon):
    df = spark.createDataFrame([(1, "寿司が食べたい。")], "id bigint, text string")
    flat = explode_tokens(tokenize(df, "text", lexicon), "token", ["id"]).orderBy("position").collect()
    assert [r.position for r in flat] == [0, 1, 2, 3, 4]
    assert flat[2].base_form == "食べる"


def test_modes_share_one_lattice(spark, lexicon):
    df = spark.createDataFrame([(1, "関西国際空港で、")], "id bigint, text string")
    row = tokenize_modes(df, "text", lexicon, {"n": Mode.NORMAL, "s": Mode.SEARCH}).first()
    assert [t.surface_form for t in row.n] == ["関西国際空港", "で", "、"]
    assert [t.surface_form for t in row.s] == ["関西", "国際", "空港", "で", "、"]


def test_unknown_mode_rejected():
    with pytest.raises(ValueError):
        Mode.parse("FAST")
    assert Mode.parse("search") is Mode.SEARCH


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_rows_are_solved_where_they_are(spark, lexicon):
    df = spark.createDataFrame([(1, "猫である。")], "id bigint, text string")
    plan = plan_of(tokenize(df, "text", lexicon))
    assert "Join" not in plan and "Aggregate" not in plan


def test_batches_larger_than_a_part(spark, lexicon, dictionary, monkeypatch):
    import pyarrow as pa

    from morphspark.operators import batches
    monkeypatch.setattr(batches, "PART_BYTES", 40)
    texts = pa.array(["", *random_texts(11, 60), None, "猫"])[1:]
    words = batches.WordArrays(**lexicon.word_arrays.value)
    solved = batches.solve_batch(texts, words, lexicon.matrix.value, {"tokens": ("tokens", "EXTENDED")})
    for text, row in zip(texts.to_pylist(), solved.to_pylist()):
        assert [tuple(t.values()) for t in row["tokens"]] == exhaustive_tokenize(text or "", dictionary, "EXTENDED")
