"""Which lines read as prose. The lines are made up for these tests."""

from pyspark.sql import functions as F

from critiq.llm.line_quality import clean_lines, line_passes

PROSE = " ".join(f"word{i}" for i in range(60))
PASS = [
    "Elle a dit « bonjour » puis « au revoir » avant de partir.", "Er sagte »ja« und dann »nein« dazu.",
    f"{PROSE} a | b {PROSE} c | d", f"What?! {PROSE} No!! {PROSE} Why?? {PROSE}",
    "She began to blog in 2009", "He wanted to read more poetry", "",
    "# Introduction", "* Wash hands", "Q&A", "AT&T rose.", "### Q&A",
]
FAIL = [
    "Home | About us | Contact | Help", "Home » News » Sport", "BUY NOW!! CHEAP!! WIN!!",
    "$$ ## 5", "a | b & c * d",
    "© 2020 Example Inc. All rights reserved.", "Read more", "Sign up or log in",
]


def test_marks_and_phrases_are_judged_by_their_share_of_the_line(spark):
    lines = spark.createDataFrame([(line,) for line in PASS + FAIL], "line string")
    passed = {r.line for r in lines.where(line_passes(F.col("line"))).collect()}
    assert passed == set(PASS)


def test_menus_go_and_headings_and_lists_stay(spark):
    text = "\n".join([
        "Home", "About us", "Contact", "", PROSE + ".", "Chapter one", "Rain fell.", "* soap", "* warm water", "* towels",
        "Yes,", "she said", "No", PROSE + "!", "Login", "Search", "Site map", "Help",
    ])
    row = clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text.split("\n") == [
        "", PROSE + ".", "Chapter one", "Rain fell.", "* soap", "* warm water", "* towels", "Yes,", "she said", "No",
        PROSE + "!"]
