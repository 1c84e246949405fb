"""Text expressions behave like Python's str.strip() and str.title()."""

import random

from vitrine.functions import clean_title, clean_upper, strip_text, title_case

ALPHABET = ("abcxyzABCXYZáéíóúãõçâêôàüÁÉÍÓÚÃÕÇÂÊÔÀÜñÑ0123456789'-_./, \t\n\r\x0b\x0c\xa0 "
            "\x1c\x1f")


def random_strings(n, seed):
    rnd = random.Random(seed)
    return [("".join(rnd.choice(ALPHABET) for _ in range(rnd.randrange(0, 14))),) for _ in range(n)]


def test_strip_and_title_match_python(spark):
    rows = random_strings(3000, 5) + [("credit_card",), ("tv 4k",), ("  ana-maria d'ávila ",),
                                      ("",), ("\xa0 loja 24h\t\n",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select("s", strip_text("s").alias("st"), title_case("s").alias("ti"),
                    clean_title("s").alias("ct"), clean_upper("s").alias("cu")).collect()
    for r in got:
        assert r.st == r.s.strip(), repr(r.s)
        assert r.ti == r.s.title(), repr(r.s)
        assert r.ct == r.s.strip().title(), repr(r.s)
        assert r.cu == r.s.strip().upper(), repr(r.s)


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "s string")
    r = df.select(strip_text("s").alias("a"), clean_title("s").alias("b")).first()
    assert r.a is None and r.b is None
