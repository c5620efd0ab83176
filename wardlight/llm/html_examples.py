"""Labelled training data for the default block classifier.

The pages are hand-written, one for each common layout. A block is encoded as its word count, then the percentage
of link words if there are any, then flags: ``a`` in an article or ``m`` in the main area, ``f`` in page chrome
such as a menu or footer, ``h`` a heading or ``t`` the title. A leading ``+`` labels it as main text and a leading
``-`` as boilerplate.
"""

from __future__ import annotations

import re

from wardlight.llm.html_blocks import Block

LABELLED_PAGES = {
    "news story with landmarks": """
        -24f -2:100fh -1:100f -1:100f -2:100f -1:100f -9f +8ah +46a +71:4a +3a +58a +4ah +33:9a +1a
        -2fh -7:100f -6:100f -12f""",
    "blog post with reader comments": """
        -3fh -6f -1:100f -1:100f +5ah -4:50af +112a +2a +1a +87:2a -1:100af -1:100af +19a
        -2afh -3:33af -64af -2af -27af -140af -5f""",
    "poem of short lines": "-1:100f -1:100f -14f +2ah +6a +5a +1a +7a +2a +4a -8f",
    "article that is only a line": "-1:100f -31f +1ah +1a -45f",
    "bare article": "+3a +240a +12a",
    "article with an advert and a table": "+11ah +39a -17af +52a +1a +1a +2a +1a +1:100a +26:15a -1af +9:33a",
    "article amid unnamed boxes": """
        -38 -1:100 -1:100 -1:100 -11 +7ah +64a +15a +90:3a -3h -55 -42 -8:100 -6:100 -73 -16:12""",
    "article after an unnamed teaser": "-4h -61 -29 +6at +18a +5:100a +44a +8:62a +2a -21 -9",
    "article with unnamed link lists": """
        -1:100a -1:100a -2:100a +9ah +57a +3:100a +81a +14:57a +36a -6:100a -8:100a -5:100a -7:100a -10f""",
    "manual page with a linked title": "-1:100f -5f +4:100ah +28a +2ah +13:23a +6a +47a +2:100a -7f",
    "article between a menu and linked footer": "-2:100f +6:100ah +35a +22a +4:100a -1:100f -1:100f",
    "article in a main area with extras": "-1:100f -33m +5at +21a +2a +9a -2mh -58m -47m -3:100m -12f",
    "main area with teasers as articles": "-1:100 -7 +6mt +84m +3m +52m +110m -7:100ah -9:100ah -6:100ah -10",
    "story between unnamed menus": """
        -1:100 -2:100 -1:100 +4t +48 +1 +2h +63:3 -1:100 -1:100 -2:100 -4""",
    "short story above a line of links": "-1:100 -1:100 -3:100 +5t +37 +6 +44:4 -5:80",
    "long story above its tags": "+7t +92 +40 +2 +57 -1:100 -1:100 -1:100 -6:67 -5",
    "story in plain boxes": """
        -2:100 -1:100 -1:100 -1:100 -2:100 +9h +54 +38:5 +4 +77 +3h +61 +23 -1:100 -2:100 -1:100 -11:18""",
    "story in a layout table": """
        -3 -1:100 -1:100 -1:100 -6:83 +6h +120 +2 +1 +45:11 +18 +96 +7 -4:100 -5:100 -3:100 -9""",
    "plain story between a menu and a footer": "-1:100f -1:100f -19f +10h +31 +5 +12 +66 +2 -14f",
    "plain story with a sidebar": "-2fh -1:100f +4h +17 +8 +49:6 +27 -1fh -43f -5:100f -36f -68f -6f",
    "essay without any layout": "+5h +150 +88 +1 +35 +14",
    "note of a single paragraph": "+22",
    "note of a few words": "+3",
    "note of short lines": "+2h +6 +4 +9 +1",
    "index of links": """
        -2h -5:100 -7:100 -4:100 -1 -6:100 -9:78 -8:100 -2h -3:100 -12:67 -5:100 -2 -1:100 -1:100 -7""",
    "story with menus on single lines": "-9:56 -5:60 +7h +42 +29:24 +58 +11 -13:54 -8:25",
    "story with teasers below": "-1:100 -1:100 +8h +73 +16 +51 -2h -9:100h -6:100h -11:100h -4 -3:100 -12",
    "login page": "-1:100f -2fh -1f -1f -3:100f -26f -4f",
}

BLOCK_SPEC_PATTERN = re.compile(r"([+-])(\d+)(?::(\d+))?([am]?)(f?)([ht]?)")
DEPTHS = {"": 0, "m": 1, "a": 2}


def parse_labelled_pages() -> list[tuple[list[Block], list[bool]]]:
    """Return each page's blocks, with empty text, and their main-text labels."""
    pages = []
    for page in LABELLED_PAGES.values():
        rows = [BLOCK_SPEC_PATTERN.fullmatch(spec).groups() for spec in page.split()]
        blocks = [
            Block(
                "",
                int(words),
                int(link_pct or 0) / 100,
                DEPTHS[area],
                bool(chrome),
                bool(heading),
                heading == "t",
            )
            for _, words, link_pct, area, chrome, heading in rows
        ]
        pages.append((blocks, [label == "+" for label, *_ in rows]))
    return pages
