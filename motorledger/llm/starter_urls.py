"""A small synthetic dataset of labelled URLs, for use until real labels are available.

Each keyword is inserted into several hostnames. All other URL components are sampled from the same
distribution for both classes, so the keywords are the only signal a model can learn.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from motorledger.llm.url_filter import ALLOW, BLOCK

# Keywords of commonly blocked sites: adult, gambling, drug spam, tracking, link farms, fraud.
BLOCKED_KEYWORDS = """
    adult xxx porn sexcam escort nude erotic hardcore
    casino slots poker jackpot roulette bets betting lotto
    pills viagra steroids meds no-prescription
    ads adserver popunder clicktrack tracker affiliate
    spam backlinks link-farm content-farm
    warez keygen replica doubler free-money prize-winner verify-account
""".split()
# Benign words that share substrings with the blocked keywords.
HARD_NEGATIVE_WORDS = """
    adulthood capricorn middlesex resort hardware cassava cashew timeslot spoken jackson route
    alphabetic sorbet lottie spillway pillar viaduct asteroid medical description roadside uploads
    observer thunder quick racetrack trekker filial spanner backyard linking links farmer farmhouse
    contents warehouse keynote republic double freely freeware monetary prized winter accountant
""".split()
# Words and URL components that carry no signal for either class.
NEUTRAL_WORDS = """
    best big blue central city club daily easy first global green guide home hub info live local
    market my net new north now online open plus point pro real shop site star studio team the top
    world zone news school library museum travel garden health music photo sport code books
""".split()
PREFIXES = ("", "", "www.", "www.", "m.", "blog.")
DOMAINS = (".test", ".example", ".example.com", ".example.org", ".example.net")
PATHS = (
    "",
    "/",
    "/en/",
    "/de/{}",
    "/fr/{}/",
    "/es/{}.html",
    "/about",
    "/page/{}",
    "/index.html",
)


def generate_starter_examples(
    spark: SparkSession, hosts_per_word: int = 8
) -> DataFrame:
    """Generate a deterministic training set with ``url`` and ``verdict`` columns."""
    rng = random.Random(0)

    def generate_word() -> str:
        syllables = (
            rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(4)
        )
        return "".join(syllables)[: rng.randint(4, 8)]

    def generate_url(word: str) -> str:
        parts = [
            word,
            *rng.sample(
                [generate_word(), *rng.sample(NEUTRAL_WORDS, 2)], rng.randint(0, 2)
            ),
        ]
        site_name = rng.choice(["-", "-", ""]).join(rng.sample(parts, len(parts)))
        path = rng.choice(PATHS).format(rng.randrange(1000))
        return f"https://{rng.choice(PREFIXES)}{site_name}{rng.choice(DOMAINS)}{path}"

    blocked_words, allowed_words = (
        BLOCKED_KEYWORDS * hosts_per_word,
        HARD_NEGATIVE_WORDS * hosts_per_word,
    )
    # Add random names as negative examples so the model allows unknown sites by default.
    allowed_words += [generate_word() for _ in blocked_words]
    urls = [generate_url(word) for word in blocked_words + allowed_words]
    verdicts = [BLOCK] * len(blocked_words) + [ALLOW] * len(allowed_words)
    return spark.createDataFrame(pa.table({"url": urls, "verdict": verdicts}))
