import re
import textwrap

import pytest

from outskirts.llm import jobs
from outskirts.llm.licences import (
    classify_paragraphs,
    document_licences,
    fit_licences,
    build_training_examples,
)
from tests.llm.corpus import DOCS_SCHEMA, random_text, with_clashing_columns
from tests.support import assert_rows_equal, dirty_data_dir, physical_plan, rows_of

# Synthetic notices and sentences, worded differently from the built-in training examples.
HELD_OUT_NOTICES = {
    "You may share this library on the conditions of the MIT licence.": "mit",
    "# SPDX-License-Identifier: Apache-2.0": "apache",
    "Our code is covered by the GNU GENERAL PUBLIC LICENSE v2 or later": "gpl",
    "The plugin comes with the GNU Lesser General Public License.": "lgpl",
    "The server falls under the GNU Affero General Public License.": "agpl",
    "Photo: J. Doe, CC BY-SA 3.0": "cc-by-sa",
    "Text offered as Creative Commons Attribution-NonCommercial 3.0 Unported": "cc-by-nc",
    "Map data shared under CC BY 4.0.": "cc-by",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the"
    " following conditions are met:": "bsd",
    "(c) 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Zebra Community License.": "unknown",
    "He studied at MIT and later got a fishing license.": "unknown",
    "The Apache lived in the south-west, and the public knew little of them.": "unknown",
    random_text(0, 300): "unknown",
}

# Standard opening text of the MIT and BSD licences, with a fictional copyright holder.
MIT = """Copyright (c) 2020 Example Ltd

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
BSD = """Copyright (c) 2020 Example Ltd
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


@pytest.fixture(scope="module")
def model(table):
    docs_df = table(
        [(n, f"{random_text(n, 30)}\nThe end of it is in the book.") for n in range(50)]
        + [(50, None)],
        DOCS_SCHEMA,
    )
    return fit_licences(build_training_examples(with_clashing_columns(docs_df)))


def test_classifies_held_out_notices(table, model):
    licences_df = document_licences(
        classify_paragraphs(table(enumerate(HELD_OUT_NOTICES), DOCS_SCHEMA), model)
    )
    assert rows_of(licences_df.select("doc_id", "licence")) == list(
        enumerate(HELD_OUT_NOTICES.values())
    )


def test_confirms_notices_regardless_of_line_wrapping(table, model):
    # Synthetic layouts and notices.
    cases = [
        (MIT, "mit", ["mit"]),
        (BSD, "bsd", ["bsd", "proprietary"]),
        (
            textwrap.indent(BSD, " * ").replace("\n", "\r\n"),
            "bsd",
            ["bsd", "proprietary"],
        ),
        (
            textwrap.fill(f"{random_text(0, 200)} {MIT} {random_text(1, 200)}", 30),
            "mit",
            ["mit"],
        ),
        ("\n\n".join(MIT.split()), "mit", ["mit"]),
        ("Licensed under CC BY-\nNC 4.0.", "cc-by-nc", ["cc-by-nc"]),
        (MIT.replace("a copy\n", f"a copy\n{random_text(2, 100)}\n"), "unknown", []),
    ]
    docs_df = table([(n, text) for n, (text, _, _) in enumerate(cases)], DOCS_SCHEMA)
    result = (
        document_licences(classify_paragraphs(docs_df, model))
        .toArrow()
        .sort_by("doc_id")
    )
    assert_rows_equal(
        result.select(["doc_id", "licence", "families"]),
        [(n, *case[1:]) for n, case in enumerate(cases)],
    )
    assert_rows_equal(
        result.select(["paragraph", "n_unconfirmed"])[:2], [(2, 0), (3, 0)]
    )


def test_prediction_requires_template_confirmation(table, model):
    docs_df = table([(1, "Released under the MIT License.")], DOCS_SCHEMA)
    paragraphs_df = classify_paragraphs(
        docs_df, model, templates={"mit": ["under the terms of the MIT License"]}
    )
    assert_rows_equal(
        paragraphs_df.where("probability > 0.9").select(
            "family", "overlap", "confirmed"
        ),
        [("mit", 0.5, False)],
    )
    assert_rows_equal(
        document_licences(paragraphs_df).select("licence", "n_unconfirmed"),
        [("unknown", 1)],
    )


def test_handles_edge_case_rows_without_python_udfs(table, model):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, f"{random_text(0, 100_000)}\n\n{mit}"),
        (4, mit),
        (4, mit),
        (None, f"{proprietary}\n{mit}"),
    ]
    licences_df = document_licences(
        classify_paragraphs(with_clashing_columns(table(rows, DOCS_SCHEMA)), model)
    )
    assert not re.search(
        "Python|Pandas|Arrow|UDF|from_json", physical_plan(licences_df)
    )
    assert_rows_equal(
        licences_df.select("doc_id", "licence", "paragraph", "families"),
        [
            (1, "unknown", None, []),
            (2, "unknown", None, []),
            (3, "mit", 2, ["mit"]),
            (4, "mit", 0, ["mit"]),
            (None, "mit", 1, ["mit", "proprietary"]),
        ],
    )


def test_empty_corpus_has_no_licences(spark, table, tmp_path):
    table([], DOCS_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert jobs.licence_scan(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="Need examples"):
        fit_licences(table([("a", "mit"), ("b", None)], "text string, family string"))


def test_job_detects_licence_notices_in_corpus(spark):
    phrases = {
        "apache": "apache license",
        "cc-by-nc": "cc by nc",
        "gpl": "general public license",
        "mit": "mit license",
        "proprietary": "all rights reserved",
    }
    docs = rows_of(
        spark.read.parquet(f"{dirty_data_dir()}/documents.parquet").select(
            "doc_id", "text"
        )
    )
    normalised = {
        doc_id: " ".join(re.findall(r"\w+", text or "")).lower()
        for doc_id, text in docs
    }
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in normalised.items()
    ]
    assert_rows_equal(
        jobs.licence_scan(spark, dirty_data_dir()).select("doc_id", "families"),
        expected,
    )
