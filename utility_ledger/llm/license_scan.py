"""Find texts that are a known licence, word for word.

Texts are brought into one canonical form, as licence matching guidelines ask:
no difference in case, punctuation, white space, copyright lines, title, or
spellings that mean the same. A digest of the whole canonical text is then looked up among
those of the known licences.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as equal, each with the one that is kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "catalogue": "catalog", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "offence": "offense", "optimise": "optimize", "organisation": "organization",
    "organise": "organize", "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "sublicence": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
#: What follows "copyright" where a licence's own sentence goes on, at the start of a line by chance.
PROSE = (r"(?:also|and|are|disclaimers?|doctrines|holders?|if|in|interests?|is|laws?|licen[sc]es?|like|lines?|notices?|of|on|or|owners?|ownership"
         r"|patent|permission|resulting|statements?|to|treaty|the (?:software|library|program))\b")
#: A line with a year and a holder, or with places for them. The sample notices inside sentences of the GPL and the MPL stay.
COPYRIGHT_LINE = (r"(?m)^(?<!69,\n)(?<!\bare\n)[^\p{L}\p{N}\n(©]*(?:copyright\b[^\p{L}\p{N}\n.;]*+(?!" + PROSE + r")[\p{L}\p{N}]|\(c\)(?=.*(?:\d{4}|[<\[]|copyright))|©).*$"
                  r"|^\W*all rights reserved\W*$")

#: Titles, which a licence may have in another form or lack.
TITLE = (r"^(?:the )?(?:(?:mit|isc|zlib|zlib libpng|bsd|(?:new|modified|revised|simplified) bsd|bsd [23] clause(?: new| revised| simplified)*) license"
         r"(?: mit| isc| zlib| expat)?|gnu (?:lesser |library )?general public license version [0-9 ]+ [a-z]+ [0-9]{4}"
         r"|apache license version 2 0 january 2004(?: https? www apache org licenses)?|mozilla public license version [0-9] [0-9]) ")


def canonical(text: Column) -> Column:
    """The text's words in lower case with one space between, copyright lines and a title left out; null stays null."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}]+", " "))
    spellings = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])
    # only texts with such a word need the word by word replacement
    varied = words.rlike(r"\b(" + "|".join(SPELLINGS) + r")\b")
    spelt = F.when(varied, F.array_join(F.transform(F.split(words, " "), lambda w: F.coalesce(spellings[w], w)), " ")).otherwise(words)
    return F.regexp_replace(spelt, TITLE, "")


def known_licenses(spark: SparkSession, folder: Path = Path(__file__).parent / "licenses") -> DataFrame:
    """Names and texts of the licences in a folder on the driver, one file each."""
    texts = [F.struct(F.lit(p.stem).alias("license_id"), F.lit(p.read_text(encoding="utf-8")).alias("text")) for p in sorted(folder.glob("*.txt"))]
    return spark.range(1).select(F.inline(F.array(*texts)))


def scanned(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every doc_id with the digest of its canonical text and the known licence that it equals, or null.

    Null texts, and texts without any letter or digit, match nothing. Repeated rows
    stay. If two known licences have one canonical form, the first name is given.
    """
    def digest(text: Column) -> Column:
        words = canonical(text)
        return F.when(words != "", F.sha2(words, 256))

    names = known.select(digest(F.col("text")).alias("digest"), "license_id").filter("digest is not null").groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return docs.select("doc_id", digest(F.col("text")).alias("digest")).join(names, "digest", "left").select("doc_id", "digest", "license_id")
