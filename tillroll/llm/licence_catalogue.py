"""The reference catalogue for licence scans: rows of an SPDX identifier and a licence text or its digest."""

from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, regexp_extract, split

# Names used for each licence in one-line notices and in the title of its text.
LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "GPL-2.0-only": (
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ),
    "GPL-3.0-only": (
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ),
    "GPL-2.0-or-later": ("GNU General Public License v2.0 or later", "GPLv2 or later"),
    "GPL-3.0-or-later": ("GNU General Public License v3.0 or later", "GPLv3 or later"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Digests that `licences.scan` reports for each long licence's published text. A second digest covers the
# text without its "how to apply" appendix. Regenerate these whenever the canonical form changes.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    "CC0-1.0": ("b9541b750682cac99cef2f104da3ecf707e05bdb4feeb8ad928221bbbfa69697",),
    "GFDL-1.2-only": (
        "7f680bb30ce988da72d9c640b90bd38caa0beddc54d0cf6a194b13ba1514ff1b",
    ),
    "GFDL-1.3-only": (
        "400b9f45d5fcf25d60d6e3941e0d1075bdee475eca6d07237e613e4b00438c87",
    ),
    "GPL-2.0-only": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    "GPL-3.0-only": (
        "641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6",
        "577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0",
    ),
    "LGPL-2.1-only": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("b73c5d5a9d3901e2b35f1f580d690f4c65a814695df9d38d30010d1d5c7273a7",),
    "MPL-2.0": ("8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d",),
}

# Opening phrases of one-line licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "This project is licensed under",
)
_ARTICLES = ("", "the", "a")
_TEXT_FILE_PATTERN = r"([^/]+?)(?:\.header)?\.txt$"


def load_built_in(spark: SparkSession) -> DataFrame:
    """Load the built-in catalogue as (licence, text, digest) rows, each with either a text or a digest.

    It includes short licences and file headers, with and without a title, and common one-line
    notices. Long licences are represented by their digests.
    """
    entries = [(RIGHTS_RESERVED, "All rights reserved.")]
    for file in files(__package__).joinpath("licence_texts").iterdir():
        licence = file.name.removesuffix(".txt").removesuffix(".header")
        titles = [
            "",
            *(
                f"{article} {name}"
                for name in LICENCE_NAMES[licence]
                for article in ("", "The")
            ),
        ]
        entries += [
            (licence, f"{title}\n{file.read_text(encoding='utf-8')}")
            for title in titles
        ]
    for licence, names in LICENCE_NAMES.items():
        entries.append((licence, f"SPDX-License-Identifier: {licence}"))
        entries += [
            (licence, f"{prefix} {article} {name}")
            for prefix in _NOTICE_PREFIXES
            for article in _ARTICLES
            for name in (licence, *names)
        ]
    digest_entries = [
        (licence, digest)
        for licence, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    texts_df = _create_literal_df(spark, entries, "text")
    return texts_df.unionByName(
        _create_literal_df(spark, digest_entries, "digest"), allowMissingColumns=True
    )


def load_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a catalogue from `<licence>.txt` and `<licence>.header.txt` files, such as the SPDX list's texts."""
    texts_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    licence = regexp_extract("_metadata.file_name", _TEXT_FILE_PATTERN, 1)
    return texts_df.select(licence.alias("licence"), col("value").alias("text"))


def _create_literal_df(
    spark: SparkSession, entries: Iterable[tuple[str, str]], column: str
) -> DataFrame:
    """Build a DataFrame from a single query plan literal, delimited by ASCII record and unit separators."""
    records = split(lit("\x1e".join(map("\x1f".join, entries))), "\x1e")
    fields = split("entry", "\x1f")
    entries_df = spark.range(1, numPartitions=1).select(explode(records).alias("entry"))
    return entries_df.select(fields[0].alias("licence"), fields[1].alias(column))
