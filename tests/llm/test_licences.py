"""Common licence notices.  The surrounding texts are made up for the tests."""

import pytest

from gridwise.llm.license_scan import license_notices

NOTICES = [
    ("Distributed under the terms of the Apache License, Version 2.0", "apache-2.0"),
    ("It may be used under the terms of the MIT license.", "mit"),
    ("GNU General Public License Version 3", "gpl,gpl-3.0"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2", "gpl,gpl-2.0"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2.0"),
    ("Use of this source code is governed by a BSD-style license; SPDX: BSD-3-Clause", "bsd"),
    ("Creative Commons Attribution-ShareAlike 4.0", "cc-by-sa"),
    ("GNU Lesser General Public License version 3", "gpl,lgpl-3.0"),
    ("the GNU Affero General Public License as published by the Free Software Foundation, either version 3", "agpl-3.0,gpl"),
    ("GNU Library General Public License version 2", "gpl"),
    ("made available under the terms of the Eclipse Public License v. 2.0", "epl-2.0"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("The lesser eclipse of 2010 cost no fee", ""),
    ("The Apache server of MIT needs no license plate, version 2", ""),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(k, f"Some words before. {text}") for k, (text, _) in enumerate(NOTICES)], "doc_id long, text string")
    return {r.doc_id: r for r in license_notices(docs).collect()}


@pytest.mark.parametrize("k", range(len(NOTICES)))
def test_complete_names_count_without_the_words_before(found, k):
    labels = NOTICES[k][1]
    assert (found[k].labels, found[k].score) == (labels, 1.0 if "gpl" in labels else 0.9 if labels else 0.0)
