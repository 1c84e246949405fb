"""Line-first cleaning of documents with SQL functions only.

Each line is judged on its own: it fails when it is navigation (a row of
separators), decoration (symbols instead of punctuation), shouting (capitals
and exclamation marks), a teaser (its end lies behind a link), or mostly
boilerplate phrases.  Failing lines are removed, and a document that loses too
much of its text that way is rejected.  Before that, very short documents and
documents made of repeated phrases fail outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
# Phrases of page furniture in English, German, French and Spanish; a line that mostly consists of them is removed.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service", "terms of use",
    "click here", "read more", "sign up", "log in", "subscribe", "enable javascript", "share this", "back to top",
    "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "nutzungsbedingungen", "impressum",
    "hier klicken", "weiterlesen", "mehr lesen", "registrieren", "anmelden", "abonnieren", "nach oben",
    "tous droits réservés", "accepter les cookies", "politique de confidentialité", "mentions légales",
    "conditions d'utilisation", "cliquez ici", "lire la suite", "s'inscrire", "se connecter", "s'abonner",
    "haut de page",
    "todos los derechos reservados", "aceptar cookies", "política de privacidad", "aviso legal", "términos de uso",
    "haz clic aquí", "leer más", "regístrate", "iniciar sesión", "suscríbete", "volver arriba",
)
# How a teaser ends that goes on behind a link: "[...]" or an arrow.
TEASER_END = r"(\[(\.\.\.|…)\]|[›→▸►])[ \t-\r]*$"
WINDOW_PLACE = 32  # bits of a window's number that hold its place


def _line_passes(line: Column) -> Column:
    navigation = F.regexp_count(line, F.lit("[|]")) >= 3
    decoration = F.regexp_count(line, F.lit(SYMBOLS)) * 10 > F.length(line)
    shouting = line.contains("!!") & (F.upper(line) == line)
    # Whole words only: "catalog in print" does not hold "log in".
    phrases = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
    boilerplate = 2 * F.length(F.regexp_replace(F.lower(line), phrases, "")) < F.length(line)
    return ~(navigation | decoration | shouting | line.rlike(TEASER_END) | boilerplate)


def clean_documents(docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                    min_kept_percent: int = 50) -> DataFrame:
    """``docs`` with counts, the cleaned text and the verdict of every row.

    Adds n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    3-word windows that occur twice or more), base_failed, clean_text (the
    lines that passed) and kept.  A document fails outright when it has fewer
    than ``min_words`` words or more than ``max_repeated_percent`` of them in
    repeated windows; otherwise it is kept if the lines that passed hold at
    least ``min_kept_percent`` of its characters.  A NULL text has no words,
    so it fails.  Columns of these names in ``docs`` are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text",
             "kept"]
    own = [c for c in docs.columns if c.lower() not in added]
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(*own, F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("_words"),
                        F.split(text, "\n").alias("_lines"))
    sized = split.select("*", F.size("_words").alias("n_words"), F.array_join("_words", "").alias("_solid"),
                         F.filter("_lines", lambda line: line.rlike("[^ \\t-\r]")).alias("_filled"))
    # Half a window's hash and its place share one long, so that sorting puts equal windows side by side.
    packed = F.expr(f"""sort_array(transform(sequence(0, n_words - 3), i ->
        shiftleft(xxhash64(get(_words, i), get(_words, i + 1), get(_words, i + 2)), {WINDOW_PLACE}) | i))""")
    windows = sized.select("*", F.when(F.col("n_words") >= 3, packed).alias("_windows"))
    # Few windows share their half hash by chance; the words themselves decide.
    alike = windows.select("*", F.expr(f"""sort_array(transform(transform(filter(_windows, (x, k) ->
        shiftright(x, {WINDOW_PLACE}) = shiftright(get(_windows, k - 1), {WINDOW_PLACE})
        OR shiftright(x, {WINDOW_PLACE}) = shiftright(get(_windows, k + 1), {WINDOW_PLACE})),
        x -> int(x & {2**31 - 1}L)), i ->
        struct(concat_ws(' ', get(_words, i), get(_words, i + 1), get(_words, i + 2)) AS words, i AS place)))
        """).alias("_alike"))
    starts = alike.select("*", F.expr("""transform(filter(_alike, (x, k) ->
        x.words = get(_alike, k - 1).words OR x.words = get(_alike, k + 1).words), x -> x.place)""").alias("_repeated"))
    # Each start adds the words of its window that the one before did not cover.
    covered = F.expr("""aggregate(sort_array(_repeated), struct(0L AS until, 0L AS words),
        (a, x) -> struct(x + 3L AS until, a.words + x + 3 - greatest(x, a.until) AS words), a -> a.words)""")
    counted = starts.select(
        *own, F.col("n_words").cast("long").alias("n_words"),
        F.length("_solid").cast("long").alias("word_chars"),
        F.regexp_count("_solid", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("_lines", _line_passes), "\n").alias("clean_text"),
        F.length(text).alias("_chars"))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    enough = 100 * F.length("clean_text") >= min_kept_percent * F.col("_chars")
    # The partition number, always true, holds a filter on the verdict above this
    # step.  Pushed below it, the filter would sort the windows again for each word.
    verdict = ~failed & enough & (F.spark_partition_id() >= 0)
    return counted.withColumn("base_failed", failed).withColumn("kept", verdict).drop("_chars")
