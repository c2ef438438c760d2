"""A tiny dictionary with invented ids and costs, used to check tokenization.

``context`` serves as both left and right id; 0 is the segment edge.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from morphspark.sources.lexicon import Lexicon

# entry_id, surface, context, cost, part_of_speech, base_form
WORDS = [
    (1, "吾輩", 1, 3000, "名詞,代名詞,一般,*", "吾輩"),
    (2, "わがはい", 1, 3000, "名詞,代名詞,一般,*", "わがはい"),
    (3, "猫", 1, 3000, "名詞,一般,*,*", "猫"),
    (4, "名前", 1, 3000, "名詞,一般,*,*", "名前"),
    (5, "寿司", 1, 3000, "名詞,一般,*,*", "寿司"),
    (6, "関西", 1, 3000, "名詞,固有名詞,地域,一般", "関西"),
    (7, "国際", 1, 3000, "名詞,一般,*,*", "国際"),
    (8, "空港", 1, 3000, "名詞,一般,*,*", "空港"),
    (9, "関西国際空港", 1, 5000, "名詞,固有名詞,組織,*", "関西国際空港"),
    (10, "は", 2, 1000, "助詞,係助詞,*,*", "は"),
    (11, "が", 2, 1000, "助詞,格助詞,一般,*", "が"),
    (12, "で", 2, 1000, "助詞,格助詞,一般,*", "で"),
    (13, "で", 3, 1200, "助動詞,*,*,*", "だ"),
    (14, "ある", 3, 1500, "助動詞,*,*,*", "ある"),
    (15, "たい", 3, 1500, "助動詞,*,*,*", "たい"),
    (16, "食べ", 4, 3000, "動詞,自立,*,*", "食べる"),
    (17, "無い", 5, 3000, "形容詞,自立,*,*", "無い"),
    (18, "まだ", 6, 2500, "副詞,助詞類接続,*,*", "まだ"),
    (19, "。", 7, 100, "記号,句点,*,*", "。"),
    (20, "、", 7, 100, "記号,読点,*,*", "、"),
]

# right_id (earlier token), left_id (later token), cost; other pairs cost 0
CONNECTIONS = [(2, 3, 2000), (3, 3, -500), (4, 3, -500)]

# char_class, first, last, invoke, grouped
CHAR_CLASSES = [
    ("KANJI", 0x3005, 0x3005, False, False),
    ("KANJI", 0x3400, 0x4DBF, False, False),
    ("KANJI", 0x4E00, 0x9FFF, False, False),
    ("HIRAGANA", 0x3041, 0x309F, False, True),
    ("KATAKANA", 0x30A1, 0x30FF, True, True),
    ("KATAKANA", 0xFF66, 0xFF9F, True, True),
    ("ALPHA", 0x41, 0x5A, True, True),
    ("ALPHA", 0x61, 0x7A, True, True),
    ("ALPHA", 0xC0, 0xD6, True, True),
    ("ALPHA", 0xD8, 0xF6, True, True),
    ("ALPHA", 0xF8, 0x24F, True, True),
    ("NUMERIC", 0x30, 0x39, True, True),
    ("NUMERIC", 0xFF10, 0xFF19, True, True),
    ("SPACE", 0x09, 0x0A, False, True),
    ("SPACE", 0x0D, 0x0D, False, True),
    ("SPACE", 0x20, 0x20, False, True),
    ("DEFAULT", None, None, False, True),
]

# entry_id, char_class, context, cost, part_of_speech
UNKNOWN = [
    (101, "KANJI", 1, 10000, "名詞,一般,*,*"),
    (102, "HIRAGANA", 1, 12000, "名詞,一般,*,*"),
    (103, "KATAKANA", 1, 8000, "名詞,一般,*,*"),
    (104, "ALPHA", 1, 8000, "名詞,固有名詞,一般,*"),
    (105, "NUMERIC", 1, 8000, "名詞,数,*,*"),
    (106, "SPACE", 8, 1000, "記号,空白,*,*"),
    (107, "DEFAULT", 7, 9000, "記号,一般,*,*"),
]

# text, mode, expected surfaces, path cost
EXPECTED = [
    ("吾輩わがはいは猫である。名前はまだ無い。", "NORMAL",
     ["吾輩", "わがはい", "は", "猫", "で", "ある", "。", "名前", "は", "まだ", "無い", "。"], None),
    ("関西国際空港で、", "NORMAL", ["関西国際空港", "で", "、"], 6100),
    ("関西国際空港で、", "SEARCH", ["関西", "国際", "空港", "で", "、"], 10100),
    ("寿司が食べたい。", "NORMAL", ["寿司", "が", "食べ", "たい", "。"], 8100),
    ("スパークは、", "SEARCH", ["スパーク", "は", "、"], 9100),
    ("スパークは、", "EXTENDED", ["ス", "パ", "ー", "ク", "は", "、"], 9100),
    ("猫はSpark 41", "NORMAL", ["猫", "は", "Spark", " ", "41"], 21000),
]


def fixture_lexicon(spark: SparkSession) -> Lexicon:
    words = spark.createDataFrame(
        [(e, s, c, c, cost, pos, base) for (e, s, c, cost, pos, base) in WORDS],
        "entry_id bigint, surface string, left_id int, right_id int, cost int, "
        "part_of_speech string, base_form string")
    connections = spark.createDataFrame(CONNECTIONS, "right_id int, left_id int, cost int")
    classes = spark.createDataFrame(
        CHAR_CLASSES, "char_class string, first_code_point int, last_code_point int, "
                      "invoke boolean, grouped boolean")
    unknown = spark.createDataFrame(
        [(e, k, c, c, cost, pos) for (e, k, c, cost, pos) in UNKNOWN],
        "entry_id bigint, char_class string, left_id int, right_id int, cost int, "
        "part_of_speech string")
    return Lexicon.from_tables(words, connections, classes, unknown)
