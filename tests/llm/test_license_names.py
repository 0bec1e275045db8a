"""License names as people shorten them, each with a single label."""

from larder.llm.license_scan import scan_licenses

SHORTENED = {
    "Licensed under the GPLv3": "gpl-3.0",
    "GPL v2 or later": "gpl-2.0",
    "GPL-2.0-or-later": "gpl-2.0",
    "released under GPL2": "gpl-2.0",
    "this part is GPL": "gpl",
    "LGPLv2.1": "lgpl-2.1",
    "LGPL version 2.1 only": "lgpl-2.1",
    "LGPL 2": "lgpl-2.0",
    "AGPLv3+": "agpl-3.0",
    "MPLv2": "mpl-2.0",
    "MPL 1.1": "mpl-1.1",
    "under a BSD license": "bsd",
    "BSD-style licence": "bsd",
    "BSD 3-Clause License": "bsd-3-clause",
    "the new BSD license": "bsd-3-clause",
    "OFL 1.1": "ofl-1.1",
    "SIL Open Font License 1.1": "ofl-1.1",
    "ODbL 1.0": "odbl-1.0",
    "Open Database License": "odbl-1.0",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "agplane and mplv": "",
}


def test_shortened_names(spark):
    rows = spark.createDataFrame(list(enumerate(SHORTENED)), "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(rows).collect()}
    assert {text: found[i] for i, text in enumerate(SHORTENED)} == SHORTENED
