"""A small dictionary, made up for this test, in the layout that dictionaries are published in."""

import pytest

from morphspark.operators.tokenize import tokenize
from morphspark.sources.lexicon_files import LexiconFileError, load_dictionary_release

FILES = {
    "Noun.csv": '猫,1,1,100,名詞,一般,*,*,*,*,猫,ネコ,ネコ\n",",1,1,50,記号,読点,*,*,*,*,",",*,*\n猫,1,1,100,名詞,一般,*,*,*,*,猫,ネコ,ネコ\n',
    "Adj.csv": '"a""b",2,2,-7,形容詞,*,*,*,活用,基本形,"a""b",*,*\n',
    "Symbol.csv": "　,1,1,5,記号,空白,*,*,*,*,　,*,*\n",
    "matrix.def": "3 3\n0 1 5\n1 0 -5\n1 1 0\n2 2 1\n1 2 3\n2 1 4\n0 2 1\n",
    "char.def": """# name invoke group length
DEFAULT 0 1 0   # needed
SPACE   0 1 0

KANJI\t0 0 2
KANJINUMERIC 1 1 0
0x0020 SPACE
0x4E00..0x9FFF KANJI
0x4E00 KANJINUMERIC KANJI  # one
0x4E8C KANJINUMERIC KANJI
""",
    "unk.def": "DEFAULT,1,1,900,記号,一般,*,*,*,*,*\nSPACE,1,1,10,記号,空白,*,*,*,*,*\nKANJI,1,1,800,名詞,一般,*,*,*,*,*\n"
               "KANJINUMERIC,2,2,700,名詞,数,*,*,*,*,*\n",
}


@pytest.mark.parametrize("encoding", ["UTF-8", "EUC-JP"])
def test_every_value(spark, tmp_path, encoding):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    lexicon, entries, classes = load_dictionary_release(spark, str(tmp_path), encoding)
    word = lambda i, s, context, cost, pos, reading: (i, None, s, context, context, cost, pos, s, reading)
    unknown = lambda i, name, context, cost, pos: (i, name, None, context, context, cost, pos, None, None)
    assert [tuple(r) for r in entries.orderBy("entry_id").collect()] == [
        word(1, 'a"b', 2, -7, "形容詞,*,*,*", "*"), word(2, "猫", 1, 100, "名詞,一般,*,*", "ネコ"),
        word(3, ",", 1, 50, "記号,読点,*,*", "*"), word(4, "猫", 1, 100, "名詞,一般,*,*", "ネコ"),
        word(5, "　", 1, 5, "記号,空白,*,*", "*"),
        unknown(6, "DEFAULT", 1, 900, "記号,一般,*,*"), unknown(7, "SPACE", 1, 10, "記号,空白,*,*"),
        unknown(8, "KANJI", 1, 800, "名詞,一般,*,*"), unknown(9, "KANJINUMERIC", 2, 700, "名詞,数,*,*")]
    found = {tuple(map(lambda x: tuple(x) if isinstance(x, list) else x, r)) for r in classes.collect()}
    number = ("KANJINUMERIC", True, True, 0, ("KANJI",))
    of = lambda first, last, name, invoke, grouped, length, also: (name, first, last, invoke, grouped, length, also)
    assert found == {of(0x20, 0x20, "SPACE", False, True, 0, ()), of(0x4E00, 0x4E00, *number), of(0x4E8C, 0x4E8C, *number),
                     of(0x4E01, 0x4E8B, "KANJI", False, False, 2, ()), of(0x4E8D, 0x9FFF, "KANJI", False, False, 2, ()),
                     of(None, None, "DEFAULT", False, True, 0, ())}
    assert {tuple(r) for r in lexicon.connections.collect()} == {
        (0, 1, 5), (1, 0, -5), (1, 1, 0), (2, 2, 1), (1, 2, 3), (2, 1, 4), (0, 2, 1)}
    text = spark.createDataFrame([("猫二一,",)], "body string")
    assert [t.surface_form for t in tokenize(text, "body", lexicon).first().token] == ["猫", "二一", ","]


def test_a_class_without_template_is_refused(spark, tmp_path):
    for name, text in (FILES | {"unk.def": "DEFAULT,1,1,900,記号,一般,*,*,*,*,*\n"}).items():
        (tmp_path / name).write_text(text)
    with pytest.raises(LexiconFileError):
        load_dictionary_release(spark, str(tmp_path), "UTF-8")
