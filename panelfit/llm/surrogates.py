"""Replace personal data by surrogates.

Electronic addresses, phone, card, bank account and social security numbers, network
addresses and titled names are detected by pattern, and so is every mention, without
a title, of a name that has one elsewhere in the same text.  Each distinct value gets
a surrogate derived from a secret key: of the same type and format, digits for
digits and letters of the same script, card numbers with a valid check digit,
given names that fit the title's gender and surnames that fit their own.  The same value
has the same surrogate everywhere, however it is spaced or capitalized, and a surname the same one with or without a given name.  All
surrogates are then compared: where two values share one, or a surrogate is
itself a value of the texts, another is drawn until none does.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.session import cut_lineage

MALE = "Mr|Mister|Sir|Lord|Herrn?|Señor|Sr|Monsieur|Господин"
FEMALE = "Mrs|Ms|Miss|Madam|Lady|Frau|Señora|Sra|Doctora|Dra|Madame|Mme|Mademoiselle|Mlle|Госпожа"
TITLES = rf"(?:{MALE}|{FEMALE}|Mx|Dr|Doctor|Docteur|Prof|Professor|Professeur|Доктор|Профессор)"
#: Initials, the small words within surnames, and a name such as Stone, O'Brien or Smith-Jones.
#: Java matches a repeated group by recursion unless it is possessive or bounded, so all are: a long text must not use up the stack.
INITIALS, PARTICLE = r"(?:\p{Lu}\.)++", "(?:von|van|vom|zu|de|den|der|del|della|di|da|du|la|le|al|bin)"
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:['’-]\p{Lu}\p{L}*)*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Phone numbers as written within a country, by leading digits and grouping: 01 23 45 67 89, 0171 2345678 and
#: 020 7946 0958, 612 345 678 and 612 34 56 78, 91 234 56 78, 8 (495) 123-45-67.  Longer rows of numbers are none.
_NATIONAL = "|".join([
    r"0[1-9](?:[ .-]\d{2}){4}",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?/ ?|[ -]))(?:\d{5,8}|\d{3,4}(?:[ -]\d{2,5}){1,2})",
    r"[6-9]\d{2}(?:(?:[ -]\d{3}){2}|(?:[ -]\d{2}){3})",
    r"9\d[ -]\d{3}(?:[ -]\d{2}){2}",
    r"8(?: ?\(\d{3}\) ?|[ -]\d{3}[ -])\d{3}[ -]\d{2}[ -]\d{2}",
])
#: What is detected, in the order in which it is tried.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)++",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])(?:\d{4}(?:[ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})(?![\p{L}\p{N}])",
    "address": rf"(?<![\p{{L}}\p{{N}}.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\p{{L}}\p{{N}}]|\.\d)",
    "security": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"(?<![\p{L}\p{N}])(?:\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,5}|\(?\d{3}(?:\)[ .-]?|[ .-])\d{3}[ .-]\d{4}"
    rf"|(?<!\d[ .,-])(?:{_NATIONAL})(?![ .,-]?\d))(?![\p{{L}}\p{{N}}])",
    "name": rf"(?<!\p{{L}})(?:{TITLES}\.? ){{1,4}}(?:(?:{INITIALS}|{PARTICLE}) ?\b){{0,8}}{NAME}(?: (?:(?:{INITIALS}|{PARTICLE}) ){{0,8}}{NAME}){{0,2}}",
}
ANY = "|".join(PATTERNS.values())

#: Letters and digits are replaced by others of their kind.
ALPHABETS = {
    "[0-9]": "0123456789",
    "[a-zß-öø-ÿ]": "abcdefghijklmnopqrstuvwxyz",
    "[A-ZÀ-ÖØ-Þ]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "[а-яё]": "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "[А-ЯЁ]": "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "[α-ωά-ώ]": "αβγδεζηθικλμνξοπρστυφχψω",
    "[Α-ΩΆ-Ώ]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    "[א-ת]": "אבגדהוזחטיכלמנסעפצקרשת",
    "[ء-ي]": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
#: Surrogate names are put together from a beginning, syllables and an ending, by kind and script.
#: A further syllable gives 16 times as many, so there are always enough.
NAMES = {
    ("given m", "latin"): ("Al Be Ca Da E Fa Ga Ha I Jo Ka La Ma Na O Ra Sa Ta Va Wi", "an ar el en er il in ir ol on or ul am em im om", "an ard bert ius o on us win"),
    ("given f", "latin"): ("Al Be Ca Da E Fa Ga Ha I Jo Ka La Ma Na O Ra Sa Ta Va Wi", "an ar el en er il in ir ol on or ul am em im om", "a elle etta ia ina ine isa ora"),
    ("given", "latin"): ("Al Be Ca Da E Fa Ga Ha I Jo Ka La Ma Na O Ra Sa Ta Va Wi", "an ar el en er il in ir ol on or ul am em im om", "y ie is ey"),
    ("family m", "latin"): ("Ald Bar Ber Cal Dor Eld Fal Gar Hal Jan Kel Lan Mar Nor Pal Ram Ros Sel Tor Wal", "an ar el en er il in ir ol on or ul am em im om", "berg den dorf ford ger ham land ler man ner quist sen son ton vell wood"),
    ("given m", "cyrillic"): ("Ал Бор Вал Вит Ген Дан Ег Кир Лав Мак Рад Сав Тим Фад", "ан ар ев ел ен ер им ин ир он ор ам ат ем ет ис", "ий ей ан им"),
    ("given f", "cyrillic"): ("Ал Бор Вал Вит Ген Дан Ег Кир Лав Мак Рад Сав Тим Фад", "ан ар ев ел ен ер им ин ир он ор ам ат ем ет ис", "а ия ина ея"),
    ("given", "cyrillic"): ("Ал Бор Вал Вит Ген Дан Ег Кир Лав Мак Рад Сав Тим Фад", "ан ар ев ел ен ер им ин ир он ор ам ат ем ет ис", "я ша ня"),
    ("family m", "cyrillic"): ("Бел Вол Гор Дан Жар Зим Кар Лад Мор Наз Пав Рад Сол Тар Хар Чер", "ан ар ев ел ен ер им ин ир он ор ам ат ем ет ис", "ов ин"),
    ("family f", "cyrillic"): ("Бел Вол Гор Дан Жар Зим Кар Лад Мор Наз Пав Рад Сол Тар Хар Чер", "ан ар ев ел ен ер им ин ир он ор ам ат ем ет ис", "ова ина"),
    ("given m", "greek"): ("Αλ Βασ Γερ Δαν Ευ Θε Καλ Λε Μαρ Νικ Παν Στεφ", "αν αρ ελ εν ερ ιλ ιν ιρ ον ορ αμ εμ ιμ ομ ατ ετ", "ος ης ας"),
    ("given f", "greek"): ("Αλ Βασ Γερ Δαν Ευ Θε Καλ Λε Μαρ Νικ Παν Στεφ", "αν αρ ελ εν ερ ιλ ιν ιρ ον ορ αμ εμ ιμ ομ ατ ετ", "α ια η"),
    ("given", "greek"): ("Αλ Βασ Γερ Δαν Ευ Θε Καλ Λε Μαρ Νικ Παν Στεφ", "αν αρ ελ εν ερ ιλ ιν ιρ ον ορ αμ εμ ιμ ομ ατ ετ", "ι υ"),
    ("family m", "greek"): ("Αλ Βασ Γερ Δαν Ευ Θε Καλ Λε Μαρ Νικ Παν Στεφ", "αν αρ ελ εν ερ ιλ ιν ιρ ον ορ αμ εμ ιμ ομ ατ ετ", "όπουλος ίδης άκης"),
    ("family f", "greek"): ("Αλ Βασ Γερ Δαν Ευ Θε Καλ Λε Μαρ Νικ Παν Στεφ", "αν αρ ελ εν ερ ιλ ιν ιρ ον ορ αμ εμ ιμ ομ ατ ετ", "οπούλου ίδου άκη"),
}
#: Surnames of women, by their endings: Иванова, Белая, Παπαδοπούλου.
FEMININE = "(?:[оеё]ва|ина|ая|ου|άκη)$"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _byte(digest: Column, i: Column | int) -> Column:
    at = (F.lit(i) if isinstance(i, int) else i) % 64 * 2 + 1
    return F.conv(F.substring(digest, at, F.lit(2)), 16, 10).cast("int")


def _scramble(value: Column, digest: Column) -> Column:
    """Each digit or letter replaced by another of its kind, all else as it was."""

    def one(c: Column, i: Column) -> Column:
        out = c
        for kind, letters in reversed(ALPHABETS.items()):
            out = F.when(c.rlike(kind), F.substring(F.lit(letters), _byte(digest, i) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), one), "")


def _luhn(number: Column) -> Column:
    """The check sum, modulo 10, of a card number's digits."""

    def weigh(c: Column, i: Column) -> Column:
        n = c.cast("int") * (i % 2 + 1)
        return F.when(n > 9, n - 9).otherwise(n)

    digits = F.transform(F.split(F.reverse(F.regexp_replace(number, r"\D", "")), ""), weigh)
    return F.aggregate(digits, F.lit(0), lambda a, n: a + n) % 10


def canonical(kind: Column, value: Column) -> Column:
    """What all spellings of a value share: names and addresses in lower case, numbers without what separates their digits."""
    number = F.regexp_replace(value, r"[^\p{L}\p{N}+]", "")
    return F.when(kind.isin("card", "account", "security", "phone"), number).when(kind == "address", value).otherwise(F.lower(value))


def written_like(kind: Column, surrogate: Column, value: Column) -> Column:
    """A canonical value's surrogate in the format of one spelling of the value."""
    signs = F.regexp_replace(surrogate, r"\+", "")
    before = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
    number = F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"[\p{L}\p{N}]"), F.substring(signs, before(i) + 1, F.lit(1))).otherwise(c)), "")
    # The surrogate of an electronic address is as long as the address.
    email = F.array_join(F.transform(F.split(surrogate, ""), lambda c, i: F.when(F.substring(value, i + 1, F.lit(1)).rlike(r"\p{Lu}"), F.upper(c)).otherwise(c)), "")
    name = F.when((F.length(value) > 1) & (value == F.upper(value)), F.upper(surrogate)).otherwise(surrogate)
    return F.when(kind.isin("card", "account", "security", "phone"), number).when(kind == "email", email).when(kind == "address", surrogate).otherwise(name)


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of a canonical value; every attempt gives another."""
    hashed = lambda *parts: F.sha2(F.concat_ws("|", F.lit(key), *parts), 512)
    digest = hashed(kind, attempt.cast("string"), value)
    domain = F.substring_index(value, "@", -1)
    ending = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    host = domain.substr(F.lit(1), F.length(domain) - F.length(ending))
    email = F.concat(_scramble(F.substring_index(value, "@", 1), digest), F.lit("@"), _scramble(host, hashed(F.lit("host"), host)), ending)
    drawn = F.concat(value.substr(1, 1), _scramble(value.substr(F.lit(2), F.length(value) - 2), digest))
    check = (10 - _luhn(F.concat(drawn, F.lit("0")))) % 10
    card = F.concat(drawn, F.when(_luhn(value) == 0, check.cast("string")).otherwise((_byte(digest, 63) % 10).cast("string")))
    address = F.array_join(F.transform(F.split(value, r"\."), lambda o, i: (_byte(digest, i) % 254 + 1).cast("string")), ".")
    # Country codes and the zero before an area code stay.
    prefix = F.when(kind == "phone", F.regexp_extract(value, rf"^({COUNTRY}|0|)", 1)).when(kind == "account", value.substr(1, 2)).otherwise("")
    number = F.concat(prefix, _scramble(value.substr(F.length(prefix) + 1, F.length(value)), digest))
    out = F.when(kind == "email", email).when(kind == "card", card).when(kind == "address", address)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    named = F.when(kind == "family", F.when((script != "latin") & value.rlike(FEMININE), "family f").otherwise("family m")).otherwise(kind)
    for (part, letters), pieces in NAMES.items():
        begin, middle, end = (F.split(F.lit(p), " ") for p in pieces)
        pick = lambda pool, i: F.element_at(pool, _byte(digest, i) % F.size(pool) + 1)
        syllables = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda i: pick(middle, i + 2)), "")
        out = out.when((named == part) & (script == letters), F.concat(pick(begin, 0), syllables, pick(end, 1)))
    return out.otherwise(number)


def _atoms(found: Column) -> Column:
    """A detected value as the (kind, value) parts that are replaced one by one: names word by word.

    Titles and particles stay.  The kind of a word without a title is ``mention``, and that of a
    given name whose title fits any gender is ``given``."""
    words = F.split(F.regexp_replace(found, rf"(?<=\.)(?={NAME})", " "), " ")
    atom = lambda kind, value: F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))
    titled = lambda titles: found.rlike(rf"^(?:{TITLES}\.? )*(?:{titles})\.? ")
    given = F.when(titled(MALE), "given m").when(titled(FEMALE), "given f").otherwise("given")
    part = lambda word, i: (
        F.when(word.rlike(rf"^(?:{TITLES}\.?|{PARTICLE})$"), "title").when(word.rlike(f"^{INITIALS}$"), "initials").when(i == F.size(words) - 1, "family").otherwise(given)
    )
    out = F.when(found.rlike(f"^(?:{PATTERNS['name']})$"), F.transform(words, lambda word, i: atom(part(word, i), word)))
    for kind, pattern in PATTERNS.items():
        if kind != "name":
            out = out.when(found.rlike(f"^(?:{pattern})$"), F.array(atom(kind, found)))
    return out.when(~found.rlike("[0-9@]"), F.transform(words, lambda word: atom("mention", word))).otherwise(F.array(atom("phone", found)))


def _mentions(text: Column) -> Column:
    """What to look for in a text besides ``ANY``: the names that have a title in it."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), lambda name: F.split(F.regexp_replace(name, r"\.", " "), " ")))
    names = F.array_distinct(F.filter(words, lambda w: w.rlike(f"^{NAME}$") & ~w.rlike(f"^{TITLES}$")))
    # Of two names that start alike, the longer one is tried first.
    either = F.concat(F.lit("(?:"), F.array_join(F.reverse(F.array_sort(names)), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, F.concat(F.lit(r"|(?<![\p{L}\p{N}])"), either, F.lit("(?: "), either, F.lit(")*+"))).otherwise("")


def _resolved(atoms: DataFrame) -> DataFrame:
    """``atoms`` with mentions as the kind of name they are in their text, and given
    names of open gender as that which they have with another title."""
    same = ["_a", "_b", "value"]
    own = atoms.where("kind = 'family' or kind like 'given%'").groupBy(*same).agg(F.min("kind").alias("own"))
    atoms = atoms.join(own, same, "left").withColumn("kind", F.when(F.col("kind") == "mention", F.coalesce("own", F.lit("family"))).otherwise(F.col("kind"))).drop("own")
    gender = atoms.where("kind in ('given m', 'given f')").groupBy("value").agg(F.min("kind").alias("gender"))
    return atoms.join(gender, "value", "left").withColumn("kind", F.when(F.col("kind") == "given", F.coalesce("gender", "kind")).otherwise(F.col("kind"))).drop("gender")


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, canonical value): no two values of a
    kind share a surrogate, and none is a value itself."""
    kind, value, attempt = F.col("kind"), F.col("value"), F.col("attempt")
    drawn = cut_lineage(values.withColumn("attempt", F.lit(0)).withColumn("surrogate", surrogate(kind, value, attempt, key)))
    while True:
        # Per surrogate, who keeps it: the first value to have drawn it, unless it is a value of the texts.
        claims = drawn.select("kind", "surrogate", F.struct("attempt", "value").alias("claim"), F.lit(False).alias("real"))
        real = drawn.select("kind", F.when(F.col("kind").isin("email", "address") | F.col("value").rlike("[0-9]"), F.col("value")).otherwise(F.initcap("value")).alias("surrogate"), F.lit(None).cast("struct<attempt:int,value:string>").alias("claim"), F.lit(True).alias("real"))
        owners = claims.unionByName(real).groupBy("kind", "surrogate").agg(F.min("claim").alias("owner"), F.max("real").alias("real"), F.count("claim").alias("n"))
        taken = owners.where("n > 1 or (real and n > 0)").select("kind", "surrogate", F.when(~F.col("real"), F.col("owner.value")).alias("owner"))
        if taken.isEmpty():
            return drawn.select("kind", "value", "surrogate")
        again = F.col("taken") & ~F.coalesce(F.col("owner") == value, F.lit(False))
        drawn = drawn.join(taken.withColumn("taken", F.lit(True)), ["kind", "surrogate"], "left").withColumn("again", F.coalesce(again, F.lit(False)))
        drawn = drawn.withColumn("attempt", attempt + F.col("again").cast("int"))
        drawn = cut_lineage(drawn.withColumn("surrogate", F.when(F.col("again"), surrogate(kind, value, attempt, key)).otherwise(F.col("surrogate"))).select("kind", "value", "attempt", "surrogate"))


def replace_personal_data(docs: DataFrame, key: str, count_as: str | None = "replaced") -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced values in the column ``count_as``, if any.

    ``key`` is a secret: who knows it can find out which surrogate a value has.
    Texts without personal data, null and empty ones stay as they are.  Rows are
    neither matched by id nor merged, so repeated rows and ids do no harm.  Other
    columns pass through, except that one named ``count_as`` gives way."""
    rows = docs.select("text", F.struct("*").alias("row"))
    restore = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("text", count_as)]
    has = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    clean = rows.where(~has).select(*restore, "text", F.lit(0).alias("_count"))
    found = rows.where(has).withColumn("_mentions", _mentions(F.col("text")))
    pattern = F.concat(F.lit(ANY), "_mentions")
    found = found.withColumn("_found", F.regexp_extract_all("text", pattern, F.lit(0)))
    # Two 64-bit hashes name a list of values.
    found = found.select("*", F.xxhash64("_found").alias("_a"), F.xxhash64(F.lit(1), F.reverse("_found")).alias("_b"))
    # Surrogates are looked up once for each distinct list of values, not for each document.
    lists = found.groupBy("_a", "_b").agg(F.any_value("_found").alias("_found"))
    atoms = lists.select("_a", "_b", F.posexplode("_found").alias("i", "found")).select("_a", "_b", "i", F.posexplode(_atoms(F.col("found"))).alias("j", "atom"))
    atoms = cut_lineage(_resolved(cut_lineage(atoms.select("_a", "_b", "i", "j", "atom.kind", "atom.value"))))
    atoms = atoms.withColumn("canonical", canonical(F.col("kind"), F.col("value")))
    drawn = draw_surrogates(atoms.where("kind not in ('title', 'initials')").select("kind", F.col("canonical").alias("value")).distinct(), key)
    parts = atoms.join(drawn.withColumnRenamed("value", "canonical"), ["kind", "canonical"], "left")
    # There are too few initials for each to have one of its own.
    initials = _scramble(F.col("value"), F.sha2(F.concat_ws("|", F.lit(key), "kind", "value"), 512))
    parts = parts.withColumn("new", F.when(F.col("kind") == "initials", initials).otherwise(F.coalesce(written_like(F.col("kind"), F.col("surrogate"), F.col("value")), "value")))
    values = parts.groupBy("_a", "_b", "i").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("j", "new"))), lambda p: p["new"]), " ").alias("new"))
    new = values.groupBy("_a", "_b").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "new"))), lambda p: p["new"]).alias("_new"))
    between = F.split("text", pattern, -1)
    text = F.concat(between[0], F.array_join(F.zip_with("_new", F.slice(between, F.lit(2), F.size("_new")), lambda n, b: F.concat(n, b)), ""))
    changed = found.join(new, ["_a", "_b"]).select(*restore, text.alias("text"), F.size("_new").alias("_count"))
    counted = [F.col("_count").alias(count_as)] if count_as else []
    return clean.unionByName(changed).select(*[c for c in docs.columns if c != count_as], *counted)
