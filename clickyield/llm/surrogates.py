"""Replaces personal data with surrogates of the same kind and shape.

Detected are e-mail addresses, phone numbers, IP addresses, card and account
numbers, social security numbers, secrets in hexadecimal, and names: after a
form of address, or where capitalised words follow a given name or agree with an
e-mail address.  Given names are some common ones and all that the corpus has after forms
of address.  Every other mention of a name's words in the same text counts too.
A value's surrogate follows from a secret key alone, so a value reads the same
wherever it occurs, in any letter case, and can't be guessed back without the key.  Digits stay digits, and Latin, Cyrillic and Greek
letters stay letters of their script; a card number keeps its valid check digit, an address its domain's
ending, a name the gender of its form of address.

Surrogates are made once for each distinct value of the corpus, for names once for
each word, so that a surname alone still refers to the same person.  They are checked: a
value whose surrogate is another's, or is itself found in the corpus, gets the
next one, so different values stay different.  Later ones are longer, so that
they never run out: names have more syllables, and what finds no surrogate of its
own length gets more digits.

Everything is built-in DataFrame functions.  Only texts with personal data are
moved; all others stay in the scan.

Odd rows: null and empty texts stay as they are; repeated rows are treated
alike; an empty table gives an empty result; other columns are kept.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.llm.columns import free_name, frozen, let

# Forms of address, by script and gender.
MEN = ("Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος")
WOMEN = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа", "Κυρία")
EITHER = ("Dr", "Prof", "Professor", "Doctor")
TITLES = "|".join(MEN + WOMEN + EITHER)
# Common given names, to begin with; the corpus adds its own.
GIVEN = (
    "Alexander Alice Amanda Amy Andrea Andreas Andrew Angela Ann Anna Anne Anthony Antonio Barbara Ben Brian Carlos Carol Catherine "
    "Charles Christian Christine Christopher Claudia Daniel David Deborah Dmitri Donald Edward Elena Elizabeth Emily Emma Eric Eva "
    "Francisco Frank Gary George Hannah Hans Helen Henry Isabel Ivan Jack Jacob James Jane Jason Javier Jean Jennifer Jessica Joan "
    "Johann John Jonathan José Joseph Juan Julia Karen Karl Kevin Klaus Laura Linda Lisa Lucas Luis Manuel Margaret Maria Marie Martin Mary "
    "Matthew Michael Michelle Miguel Monika Nancy Natalia Nicholas Nicole Olga Oliver Olivia Otto Pablo Patricia Paul Pedro Peter Philip "
    "Pierre Rachel Rebecca Richard Robert Ruth Samuel Sandra Sarah Sergei Simon Sofia Sophie Stefan Stephen Steven Susan Thomas Timothy "
    "Ursula Victor Walter William Wolfgang"
).split()

PATTERNS = {
    "email": r"[\p{L}\p{N}_%+-]+(?:\.[\p{L}\p{N}_%+-]+)*@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"(?<![\p{L}\p{N}])(?=[0-9a-fA-F]*[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])"
    r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "number": r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])",
    "name": rf"(?<!\p{{L}})(?:{TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# What every pattern needs: most texts have none of it and are passed over quickly.
MAYBE = f"[0-9@]|[{''.join({t[0] for t in TITLES.split('|')})}](?:{'|'.join(t[1:] for t in TITLES.split('|'))})[. ]"
# Capitalised words in a row, some of which may be a name.
CAPITALS = r"(?<![\p{L}\p{N}])\p{Lu}\p{L}*\p{Ll}(?: \p{Lu}\p{L}*\p{Ll})++(?!\p{L})"

TITLED = rf"\A(?:{TITLES})\.? "
HERS = rf"\A(?:{'|'.join(WOMEN)})\.? "
LETTER = r"[\p{L}\p{M}]"

# Surrogate names are spelled from these: beginnings, middles, and endings of a man's surname; `_hers` makes a woman's of it.
LATIN = (("Bar", "Cal", "Dor", "Fen", "Gar", "Hol", "Kes", "Lin", "Mar", "Nor", "Pel", "Ros", "Sel", "Tar", "Vel", "Wes"),
         ("a", "be", "de", "ga", "ki", "la", "mo", "ne", "ra", "ri", "so", "ta", "vi", "we", "ya", "zo"), ("man", "well"))
CYRILLIC = (("Бар", "Вел", "Гор", "Дор", "Зим", "Кар", "Лад", "Мар", "Нев", "Пет", "Рос", "Сав", "Тар", "Фед", "Чер", "Яс"),
            ("а", "бе", "ва", "го", "де", "ко", "ла", "ме", "ни", "па", "ро", "са", "та", "фи", "ча", "ше"), ("нов", "ков"))
GREEK = (("Βαρ", "Γαλ", "Δορ", "Ζαν", "Θεο", "Καρ", "Λαμ", "Μαρ", "Νικ", "Παπ", "Ραλ", "Σαρ", "Ταρ", "Φιλ", "Χαρ", "Ψαρ"),
         ("α", "βε", "γο", "δι", "κα", "λο", "με", "νι", "πο", "ρα", "σι", "τα", "φο", "χα", "ψι", "ζα"), ("κης", "δης"))
# How many surrogates of its own length a value tries.
SAME_LENGTH = 4


def entities(text: Column) -> Column:
    """The personal data in a text, in order."""
    return F.when(text.rlike(MAYBE), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))


def _name_words(found: Column) -> Column:
    """The words of the names among found values, without their forms of address."""
    names = F.filter(found, lambda v: v.rlike(TITLED))
    return F.array_distinct(F.flatten(F.transform(names, lambda v: F.slice(F.split(v, " "), 2, 2))))


def _values(found: Column) -> Column:
    """What needs a surrogate: found values as they are, titled names by word."""
    return F.array_distinct(F.transform(F.concat(F.filter(found, lambda v: ~v.rlike(TITLED)), _name_words(found)), _canonical))


def _with_mentions(text: Column, words: Column) -> Column:
    """A pattern of all personal data in a text whose names have these words.

    A word that the text has in lower case too, like Brown, may begin a sentence
    without being a name; it counts as one only inside a sentence.
    """
    prose = F.regexp_replace(text, r"[\p{L}\p{N}._%+-]++@", " ")  # an address spells names in lower case
    ordinary = F.array_intersect(F.transform(words, F.lower), F.regexp_extract_all(prose, F.lit(f"{LETTER}+"), F.lit(0)))

    def mention(word: Column) -> Column:
        inside = F.when(F.array_contains(ordinary, F.lower(word)), r"(?<=[\p{Ll}\p{N},;] )").otherwise("")
        return F.concat(inside, F.lit("(?:"), F.concat_ws("|", word, F.initcap(word), F.upper(word)), F.lit(")"))

    mentions = F.array_join(F.transform(words, mention), "|")
    pattern = F.concat(F.lit(rf"{ANY}|(?<![\p{{L}}\p{{M}}\p{{N}}_])(?:"), mentions, F.lit(rf")(?!{LETTER})"))
    return F.when(F.size(words) > 0, pattern).otherwise(ANY)


def _kind(value: Column) -> Column:
    whole = [(kind, value.rlike(rf"\A(?:{pattern})\z")) for kind, pattern in PATTERNS.items() if kind != "name"]
    whole.append(("name", _is_word(value)))
    return reduce(lambda rest, k: F.when(k[1], F.lit(k[0])).otherwise(rest), reversed(whole), F.lit("number"))


def _is_word(value: Column) -> Column:
    return value.rlike(rf"\A{LETTER}+\z")


def _canonical(value: Column) -> Column:
    """Lower case; a word's by way of upper case, which alone may change letters, like that of ß."""
    return F.lower(F.when(_is_word(value), F.upper(value)).otherwise(value))


def _digest(key: str, *parts: Column) -> Column:
    """256 hexadecimal digits that depend on the key."""
    body = F.concat_ws("\x00", F.lit(key), *parts)
    return F.concat(*(F.sha2(F.concat(body, F.lit(f"\x00{i}")), 256) for i in range(4)))


def _draw(digest: Column, i: Column) -> Column:
    """The i-th of 64 numbers below 65,536 in a digest."""
    return F.conv(F.substring(digest, 1 + 4 * F.pmod(i, F.lit(64)), F.lit(4)), 16, 10).cast("int")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _respelled(value: Column, digest: Column, letters: str = "abcdefghijklmnopqrstuvwxyz", keep: int | Column = 0) -> Column:
    """value with each digit and letter after the first `keep` characters replaced by another of its kind."""
    pick = lambda chars, n: F.substring(F.lit(chars), 1 + F.pmod(n, F.lit(len(chars))), F.lit(1))

    def one(c: Column, i: Column) -> Column:
        n = _draw(digest, i)
        return (
            F.when(i < keep, c)
            .when(c.rlike("[0-9]"), F.pmod(n, F.lit(10)).cast("string"))
            .when(c.rlike("[a-zà-ÿ]"), pick(letters, n))
            .when(c.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхчшя", n))
            .when(c.rlike(r"\p{IsGreek}"), pick("αβγδεζηθικλμνξοπρστυφχψω", n))
            .when(c.rlike(r"\p{L}"), pick(letters, n))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _name(word: Column, key: str, attempt: int) -> Column:
    """A man's surname for a word of a name."""

    def of(script, d):
        starts, middles, ends = script
        pick = lambda parts, i: F.get(F.array(*map(F.lit, parts)), _draw(d, F.lit(i)) % len(parts))
        return F.concat(pick(starts, 0), *(pick(middles, i) for i in (1, 2, 3, *range(5, 5 + attempt))), pick(ends, 4))

    return let(
        _digest(key, F.lit("name"), word, F.lit(str(attempt))),
        lambda d: F.when(word.rlike(r"\p{IsCyrillic}"), of(CYRILLIC, d)).when(word.rlike(r"\p{IsGreek}"), of(GREEK, d)).otherwise(of(LATIN, d)),
    )


def _hers(surname: Column) -> Column:
    """A woman's form of a surrogate surname."""
    return F.regexp_replace(F.regexp_replace(surname, "(?<=[нк]ов)$", "а"), "(?<=[κδ]η)ς$", "")


def _his(surname: Column) -> Column:
    """The reverse of `_hers`."""
    return F.regexp_replace(F.regexp_replace(surname, "(?<=[нк]ов)а$", ""), "(?<=[κδ]η)$", "ς")


def _more_digits(value: Column, key: str, attempt: int) -> Column:
    """Nothing for the first attempts, then four digits more each time."""
    n = 4 * (attempt + 1 - SAME_LENGTH)
    if n <= 0:
        return F.lit("")
    digit = lambda d: F.concat(*((_draw(d, F.lit(i)) % 10).cast("string") for i in range(n)))
    return let(_digest(key, F.lit("more"), value, F.lit(str(attempt))), digit)


def _surrogate(kind: Column, value: Column, key: str, attempt: int) -> Column:
    more = _more_digits(value, key, attempt)
    apart = F.lit("-" if attempt >= SAME_LENGTH else "")

    def with_digest(d: Column) -> Column:
        domain = F.regexp_extract(value, r"@(.*)\z", 1)
        ending = F.regexp_extract(domain, r"(\.[^.]+)\z", 1)
        host = F.substring(domain, F.lit(1), F.length(domain) - F.length(ending))
        email = F.concat(
            _respelled(F.split(value, "@")[0], d), more, F.lit("@"),
            let(_digest(key, F.lit("domain"), domain), lambda h: _respelled(host, h)), ending,
        )
        octet = lambda i: (1 + F.pmod(_draw(d, F.lit(i)), F.lit(254))).cast("string")
        digits = _respelled(value, d)
        checked = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(9)), lambda n: F.concat(F.substring(digits, F.lit(1), F.length(digits) - 1), n.cast("string"))),
            lambda v: _luhn(F.regexp_replace(v, "[ -]", "")),
        )[0]
        # A digest draws 64 characters; a longer secret has one for each 64 of its own.
        secret = F.transform(
            F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 64).cast("int")),
            lambda i: let(
                _digest(key, value, F.lit(f"secret {attempt}"), i.cast("string")),
                lambda own: _respelled(F.substring(value, 1 + 64 * i, F.lit(64)), own, letters="abcdef"),
            ),
        )
        same_length = (
            F.when(kind == "secret", F.array_join(secret, ""))
            .when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
            .when(kind == "phone", _respelled(value, d, keep=F.length(F.regexp_extract(value, r"\A(\+[0-9]{1,3}(?=[^0-9]))?", 0))))
            .when((kind == "number") & _luhn(F.regexp_replace(value, "[ -]", "")), checked)
            .otherwise(digits)
        )
        return F.when(kind == "email", email).when(kind == "name", _name(value, key, attempt)).otherwise(F.concat(same_length, apart, more))

    return let(_digest(key, kind, value, F.lit(str(attempt))), with_digest)


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """Distinct (value) in lower case -> value and surrogate, all of them different and none of them a real value.

    Words of names have a man's surname, whose woman's form is no real value either.
    """
    open_ = frozen(values.select("value", _kind(F.col("value")).alias("kind")))
    real, done = open_.select(F.explode(F.array("value", _his(F.col("value")))).alias("real")), None
    for attempt in count():
        made = open_.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), key, attempt))
        # Compared in lower case, like the values.
        taken = real if done is None else real.union(done.select(F.lower("surrogate")))
        rank = F.row_number().over(Window.partitionBy(F.lower("surrogate")).orderBy("value"))
        tried = frozen(
            made.withColumn("first", rank == 1)
            .join(taken.distinct(), F.lower("surrogate") == F.col("real"), "left")
            .select("value", "kind", "surrogate", (F.col("first") & F.col("real").isNull()).alias("free"))
        )
        good = tried.where("free").select("value", "surrogate")
        done = good if done is None else done.union(good)
        open_ = tried.where("not free").select("value", "kind")
        if open_.isEmpty():
            return done


def _untitled_names(texts: DataFrame, mark: str, found: str, capitals: str) -> DataFrame:
    """(text_key, word): the words of names without a form of address.

    A given name counts with up to two capitalised words after it; so do two words in a row that are an e-mail address's, as in
    jane.doe@example.org.
    """
    titled = F.filter(found, lambda v: v.rlike(TITLED) & (F.size(F.split(v, " ")) == 3))
    given = F.transform(titled, lambda v: _canonical(F.split(v, " ")[1]))
    mailed = F.filter(found, lambda v: v.rlike(r"\A\p{L}{2,}[._]\p{L}{2,}@"))
    pairs = F.transform(mailed, lambda v: _canonical(F.regexp_replace(F.split(v, "@")[0], "[._]", " ")))
    common = texts.sparkSession.createDataFrame([(n.lower(),) for n in GIVEN], "known string")
    known = texts.select(F.explode(F.concat(given, pairs)).alias("known")).union(common).distinct()

    run = F.split("run", " ")
    starts = texts.select(F.col(mark).alias("text_key"), F.explode(capitals).alias("run")).distinct().select(
        "text_key", F.posexplode(F.slice(run, 1, F.size(run) - 1)).alias("i", "given"), run.alias("words")
    )
    after = F.concat_ws(" ", "given", F.get("words", F.col("i") + 1))
    tried = starts.select(
        "text_key", F.inline(F.array(
            F.struct(_canonical(F.col("given")).alias("known"), F.slice("words", F.col("i") + 1, F.lit(3)).alias("name")),
            F.struct(F.lower(F.upper(after)).alias("known"), F.slice("words", F.col("i") + 1, F.lit(2)).alias("name")),
        ))
    )
    return tried.join(known, "known").select("text_key", F.explode("name").alias("word")).distinct()


def with_surrogates(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """docs with the personal data in `text` replaced, and `n_replaced` (named freely if docs has that column)."""
    n_replaced, found, capitals, mark, at, table, untitled, pattern = (
        free_name(docs, n)
        for n in ("n_replaced", "_found", "_capitals", "_text_key", "_at", "_surrogates", "_untitled", "_pattern")
    )
    marked = docs.withColumn(found, F.coalesce(entities(F.col(text)), F.array().cast("array<string>"))).withColumn(
        capitals, F.coalesce(F.regexp_extract_all(text, F.lit(CAPITALS), F.lit(0)), F.array().cast("array<string>"))
    )
    has = (F.size(found) > 0) | (F.size(capitals) > 0)
    clean = marked.where(~has).select(*docs.columns, F.lit(0).alias(n_replaced))
    # A text's key is its content, so repeated rows need no ids of their own.
    texts = marked.where(has).withColumn(mark, F.sha2(text, 256))
    # What was found, without the texts, is read several times.
    evidence = frozen(texts.select(mark, found, capitals).distinct())
    titled = evidence.select(F.col(mark).alias("text_key"), F.explode(_values(F.col(found))).alias("value"), F.lit(None).cast("string").alias("word"))
    names = _untitled_names(evidence, mark, found, capitals)
    pairs = frozen(titled.union(names.select("text_key", _canonical(F.col("word")), "word")).distinct())
    made = surrogate_table(pairs.select("value").distinct(), key)
    by_text = pairs.join(made, "value").groupBy(F.col("text_key").alias(at)).agg(
        F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias(table), F.collect_set("word").alias(untitled)
    )

    def other(value: Column, woman: Column) -> Column:
        made = F.element_at(F.col(table), _canonical(value))
        made = F.when(woman, _hers(made)).otherwise(made)
        return F.when((value == F.upper(value)) & (value != F.lower(value)), F.upper(made)).otherwise(made)

    def replacement(value: Column, women: Column) -> Column:
        name = F.transform(F.slice(F.split(value, " "), 2, 2), lambda word: other(word, value.rlike(HERS)))
        return F.when(value.rlike(TITLED), F.concat_ws(" ", F.split(value, " ")[0], F.array_join(name, " "))).otherwise(
            other(value, _is_word(value) & F.array_contains(women, _canonical(value)))
        )

    women = F.transform(_name_words(F.filter(found, lambda v: v.rlike(HERS))), _canonical)
    joined = texts.join(by_text, F.col(mark) == F.col(at), "left")
    # Capitalised words alone are no personal data.
    unchanged = joined.where(F.col(at).isNull()).select(*docs.columns, F.lit(0).alias(n_replaced))
    words = F.array_union(_name_words(F.col(found)), F.col(untitled))
    joined = joined.where(F.col(at).isNotNull()).withColumn(pattern, _with_mentions(F.col(text), words))
    all_found = F.regexp_extract_all(text, F.col(pattern), F.lit(0))
    replacements = let(women, lambda names: F.transform(all_found, lambda v: replacement(v, names)))
    woven = F.array_join(
        F.zip_with(F.split(text, F.col(pattern), -1), replacements, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )
    replaced = joined.select(*(woven.alias(c) if c == text else F.col(c) for c in docs.columns), F.size(all_found).alias(n_replaced))
    return clean.union(unchanged).union(replaced)
