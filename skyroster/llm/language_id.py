"""Language identification in two steps: the language family, then the language within it.

Texts become shares of hashed letter trigrams.  Linear support vector machines, one
for every two families and one for every two languages of a family, are trained with
Spark ML on a bounded sample of labelled texts; a text goes to the family, then to
the language, that its machines favour most.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyroster.session import new_output_dir

UNDETERMINED = "und"
SAMPLE_TEXTS = 1000  # texts, about, that each language is learned from
FEATURES = 4096
STEEPNESS = 4.0  # of the curve that turns a machine's margin into a score

# Closely related languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
    "uralic": ["et", "fi", "hu"],
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# Letters keep their (lower-case) byte, all other ASCII becomes a space.
_LETTER_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def family(language: str) -> str:
    return _FAMILY_OF.get(language, language)


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of its hashed letter trigrams."""
    shares = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary())):
        letters = _LETTER_BYTES[np.frombuffer(text.as_buffer(), np.uint8)]
        codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        codes = codes[codes != 0x202020]
        if len(codes):
            places = (codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
            shares[row] = np.sqrt(np.bincount(places, minlength=FEATURES) / len(codes))
    return shares


@dataclass(frozen=True)
class Machine:
    """A linear support vector machine that tells two classes apart; positive margins mean the first."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    machines: tuple[Machine, ...]

    def predict(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and a score from 0 to 1."""
        families = sorted({family(x) for x in self.languages})
        chosen, scores = self._best(families, shares)
        languages = np.full(len(shares), UNDETERMINED, object)
        for number, name in enumerate(families):
            rows = np.flatnonzero(chosen == number)
            members = [x for x in self.languages if family(x) == name]
            within, share = self._best(members, shares[rows])
            languages[rows] = np.array(members, object)[within]
            scores[rows] *= share
        return languages, scores

    def _best(self, classes: list[str], shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the highest mean score over its machines."""
        if len(classes) == 1:
            return np.zeros(len(shares), int), np.ones(len(shares))
        totals = np.zeros((len(shares), len(classes)))
        for machine in self.machines:
            if machine.first in classes and machine.second in classes:
                score = 1 / (1 + np.exp(-STEEPNESS * (shares @ machine.weights + machine.offset)))
                totals[:, classes.index(machine.first)] += score
                totals[:, classes.index(machine.second)] += 1 - score
        best = totals.argmax(axis=1)
        return best, totals[np.arange(len(best)), best] / (len(classes) - 1)


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang): about ``sample_texts`` texts of each language.

    Rows with a null text or language are skipped.  Texts are chosen by the hash of
    their doc_id, so the same table gives the same model.
    """
    spark = labelled.sparkSession
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return LanguageModel((), ())
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    limit = F.lit(sample_texts) / F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])[F.col("lang")]
    shares = F.arrow_udf(lambda texts: pa.array(list(trigram_shares(texts)), pa.list_(pa.float32())), "array<float>")
    usable.where(drawn < limit).select("lang", shares("text").alias("shares")).write.parquet(folder := new_output_dir(spark, "languages"))
    sample = spark.read.parquet(folder)

    languages = sorted(r["lang"] for r in sample.select("lang").distinct().collect())
    sample = sample.withColumn("family", F.create_map(*[F.lit(x) for n in languages for x in (n, family(n))])[F.col("lang")])
    machines = [_machine(sample, "family", *pair) for pair in combinations(sorted({family(x) for x in languages}), 2)]
    machines += [_machine(sample, "lang", *pair) for pair in combinations(languages, 2) if family(pair[0]) == family(pair[1])]
    return LanguageModel(tuple(languages), tuple(machines))


def _machine(sample: DataFrame, column: str, first: str, second: str) -> Machine:
    rows = sample.where(F.col(column).isin(first, second)).select(
        (F.col(column) == first).cast("double").alias("label"), array_to_vector("shares").alias("features")
    )
    fitted = LinearSVC(maxIter=40, regParam=1e-4, standardization=False).fit(rows)
    return Machine(first, second, fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``documents`` with the predicted language and its score, from the text alone.

    ``keep`` names the two new columns; columns of these names are replaced.  Null
    texts, texts without a letter, and all texts when the model has learned no
    language, are ``und`` with score 0.
    """

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(lettered) if model.languages else []
        for at in range(0, len(rows), 512):
            part = rows[at : at + 512]
            languages[part], scores[part] = model.predict(trigram_shares(texts.take(pa.array(part))))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    predicted = F.arrow_udf(predict, "lang_pred string, score double")(text)
    rows = documents.drop(*keep).withColumn("__language", predicted)
    return rows.withColumns({keep[0]: F.col("__language.lang_pred"), keep[1]: F.col("__language.score")}).drop("__language")
