from duebook.llm.licences import licences


def test_headers_and_folders(spark):
    rows = [
        (1, "a/LICENSE", "The MIT License (MIT)\n\nCopyright by somebody\n\nPermission is hereby granted."), (2, "a/src/x.py", "print(1)"), (3, "a/src/deep/er/y.py", "# Licensed under the Apache License, Version 2.0\ncode"),
        (4, "a/src/vendor/COPYING.txt", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"), (5, "a/src/vendor/lib/z.c", "int main;"), (6, "b/x.py", "no license here, only the word"), (7, "ab/x.py", None), (8, "top.py", ""),
    ]
    found = {row["doc_id"]: (row["licence"], row["basis"], row["found_in"]) for row in licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {
        1: ("MIT", "own", "a/LICENSE"), 2: ("MIT", "inherited", "a/LICENSE"), 3: ("Apache-2.0", "own", "a/src/deep/er/y.py"), 4: ("GPL-3.0", "own", "a/src/vendor/COPYING.txt"),
        5: ("GPL-3.0", "inherited", "a/src/vendor/COPYING.txt"), 6: (None, "none", None), 7: (None, "none", None), 8: (None, "none", None),
    }


def test_licence_of_the_topmost_folder(spark):
    rows = [(1, "LICENSE", "Released under the MIT License"), (2, "LICENSE.b", "Licensed under CC BY 4.0"), (3, "x", ""), (4, "a/b/c", ""), (5, None, "")]
    found = {row["doc_id"]: row["licence"] for row in licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert found == {1: "MIT", 2: "CC-BY-4.0", 3: "MIT", 4: "MIT", 5: None}


def test_bodies_headers_and_variants(spark):
    gnu = "/*\n * This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {}General Public License\n * as published by the Free Software Foundation; either version {}\n * of the License, or (at your option) any later version.\n */\nint x;"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice."
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software": "MIT",
        bsd: "BSD-2-Clause", f"{bsd}\n\n3. Neither the name of the copyright holder may be used.": "BSD-3-Clause",
        gnu.format("program", "", "2"): "GPL-2.0", gnu.format("program", "", "3"): "GPL-3.0", gnu.format("library", "Lesser ", "2.1"): "LGPL-2.1", gnu.format("program", "Affero ", "3"): "AGPL-3.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "Licensed under CC BY 3.0": "CC-BY-3.0", "Licensed under the Apache License": "Apache-2.0",
        "// SPDX-License-Identifier: ISC": "ISC", "# SPDX-License-Identifier: GPL-2.0-or-later OR MIT": "GPL-2.0 OR MIT",
    }
    rows = [(k, f"{k}/x", text) for k, text in enumerate(texts)]
    found = {row["doc_id"]: row["licence"] for row in licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [found[k] for k in range(len(texts))] == list(texts.values())


def test_odd_rows(odd_documents):
    assert licences(odd_documents).count() == odd_documents.count()
    assert licences(odd_documents.limit(0)).count() == 0
