"""Signature rules for license statements, over lower-cased words joined by single spaces.

``NAMES`` lists the licenses: label, a pattern for the name as people write it, a word that
every such name holds. ``FORMS`` lists the sentences a name stands in, strongest first. Each
pair of the two is one rule. ``SENTENCES`` are characteristic of a license's own text or of its
standard notice, ``TITLES`` are its headings; each is one rule. A rule's place in the list is its
priority. Texts that several licenses of a family share have the family's label (``bsd``, ``gpl``).
"""

from __future__ import annotations

import re
from typing import NamedTuple

BASE_PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

PUBLISHED = "(?: as published by the free software foundation)?(?: either)?"

NAMES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit no attribution", "attribution"),
    ("apache-2", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?", "apache"),
    ("apache-1.1", "apache(?: software)?(?: license)?(?: version| v)? ?1 1", "apache"),
    ("bsd-2-clause", "(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)", "bsd"),
    ("bsd-3-clause", "(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd)", "bsd"),
    ("bsd-4-clause", "(?:original bsd|bsd 4 clause|4 clause bsd)", "bsd"),
    ("0bsd", "(?:0bsd|zero clause bsd)", "bsd"),
    ("bsd", "bsd(?: style)?", "bsd"),
    ("gpl-2", f"(?:gnu )?(?:gpl|general public license(?: gpl)?){PUBLISHED}(?: version| v)? ?v?2(?: 0)?", "g"),
    ("gpl-3", f"(?:gnu )?(?:gpl|general public license(?: gpl)?){PUBLISHED}(?: version| v)? ?v?3(?: 0)?", "g"),
    ("gpl", "(?:gnu )?(?:gpl|general public license)", "g"),
    ("lgpl-2", f"(?:gnu )?(?:lgpl|(?:lesser|library) general public license(?: lgpl)?){PUBLISHED}(?: version| v)? ?v?2(?: 0)?", "l"),
    ("lgpl-2.1", f"(?:gnu )?(?:lgpl|(?:lesser|library) general public license(?: lgpl)?){PUBLISHED}(?: version| v)? ?v?2 1", "l"),
    ("lgpl-3", f"(?:gnu )?(?:lgpl|(?:lesser|library) general public license(?: lgpl)?){PUBLISHED}(?: version| v)? ?v?3(?: 0)?", "l"),
    ("lgpl", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", "l"),
    ("agpl-3", f"(?:gnu )?(?:agpl|affero general public license(?: agpl)?){PUBLISHED}(?: version| v)? ?v?3(?: 0)?", "a"),
    ("agpl", "(?:gnu )?(?:agpl|affero general public license)", "a"),
    ("mpl-1.1", "(?:mpl|mozilla public license)(?: version| v)? ?1 1", "m"),
    ("mpl-2", "(?:mpl|mozilla public license)(?: version| v)? ?2(?: 0)?", "m"),
    ("epl-1", "(?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?", "e"),
    ("epl-2", "(?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?", "e"),
    ("eupl-1.2", "(?:eupl|european union public licen[cs]e)(?: version| v)? ?1 2", "eu"),
    ("cddl-1", "(?:cddl|common development and distribution license(?: cddl)?)(?: version| v)? ?1(?: 0)?", "c"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib(?: libpng)?", "zlib"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("bsl-1", "boost software(?: license)?(?: version)?(?: 1 0)?", "boost"),
    ("artistic-2", "artistic(?: license)?(?: version)? 2(?: 0)?", "artistic"),
    ("python-2", "(?:psf|python software foundation)(?: license)?(?: version)?(?: 2)?", "p"),
    ("php-3", "php(?: license)?(?: version)? 3(?: 01?)?", "php"),
    ("ofl-1.1", "(?:ofl|sil open font license)(?: version)?(?: 1 1)?", "o"),
    ("postgresql", "postgresql", "postgresql"),
    ("odbl-1", "(?:odbl|open database license)", "o"),
    ("cc0-1", "(?:cc0|creative commons zero)(?: 1 0)?", "c"),
    ("cc-by", "(?:cc|creative commons) (?:by|attribution)(?: [1-4] [05])?", "c"),
    ("cc-by-sa", "(?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: [1-4] [05])?", "c"),
    ("cc-by-nd", "(?:cc|creative commons) (?:by|attribution) (?:nd|no ?derivatives|no derivs)(?: [1-4] [05])?", "c"),
    ("cc-by-nc", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: [1-4] [05])?", "c"),
    ("cc-by-nc-sa", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: [1-4] [05])?", "c"),
    ("cc-by-nc-nd", "(?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?derivatives|no derivs)(?: [1-4] [05])?", "c"),
]

_THE = "(?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
# Short names are also those of other things; here the word license must follow soon.
_NAMED = "(?=(?:[^ ]+ ){{1,6}}licen[cs]e)"

FORMS = [
    ("spdx", "spdx license identifier {name}", 1.0),
    ("licensed", f"licensed under {_THE}{{name}}(?: licen[cs]e)?", 0.95),
    ("released", f"released under {_THE}{{name}}(?: licen[cs]e)?", 0.9),
    ("distributed", f"distributed under {_THE}{{name}}(?: licen[cs]e)?", 0.9),
    ("available", f"available under {_THE}{{name}}(?: licen[cs]e)?", 0.9),
    ("terms", "terms (?:and conditions )?of (?:the |an? )?{name}(?: licen[cs]e)?", 0.9),
    ("subject", f"subject to {_THE}{_NAMED}{{name}}(?: licen[cs]e)?", 0.9),
    ("governed", f"governed by {_THE}{_NAMED}{{name}}(?: licen[cs]e)?", 0.9),
    ("under", "under (?:the |an? )?{name} licen[cs]e", 0.85),
    ("license", "license {name}", 0.7),
]

_GRANT = "permission is hereby granted free of charge to any person"
_USE = "permission to use copy modify and(?: or)? distribute this software"

SENTENCES = [
    ("mit", f"{_GRANT} obtaining a copy of this software", "hereby"),
    ("mit-0", "furnished to do so the software is provided", "furnished"),
    ("bsl-1", f"{_GRANT} or organization obtaining a copy of the software", "organization"),
    ("ofl-1.1", f"{_GRANT} obtaining a copy of the font software", "font"),
    ("bsd", "redistribution and use in source and binary forms", "binary"),
    ("bsd-2-clause", "materials provided with the distribution this software is provided", "distribution"),
    ("bsd-3-clause", "materials provided with the distribution (?:3 )?(?:neither the name|the names?)", "name"),
    ("bsd-4-clause", "materials provided with the distribution (?:3 )?all advertising materials", "advertising"),
    ("isc", f"{_USE} for any purpose with or without fee is hereby granted provided", "provided"),
    ("0bsd", f"{_USE} for any purpose with or without fee is hereby granted the software", "fee"),
    ("postgresql", f"{_USE} and its documentation for any purpose without fee and without a written agreement", "agreement"),
    ("apache-2", "terms and conditions for use reproduction and distribution", "reproduction"),
    ("zlib", "origin of this software must not be misrepresented", "misrepresented"),
    ("unlicense", "unencumbered software released into the public domain", "unencumbered"),
    ("wtfpl", "fuck you want to public license", "fuck"),
    ("gpl-3", "gnu general public license is a free copyleft license for software", "copyleft"),
    ("agpl-3", "gnu affero general public license is a free copyleft license for software", "copyleft"),
    ("lgpl-3", "incorporates the terms and conditions of version 3 of the gnu general public license", "incorporates"),
    ("mpl-2", "source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("php-3", "redistributions of any form whatsoever must retain the following acknowledgment this product includes php", "php"),
    ("cc0-1", "dedicated the work to the public domain", "dedicated"),
    ("cc0-1", "creativecommons org publicdomain zero", "publicdomain"),
]
SENTENCES += [
    (f"cc-{kind}", f"creativecommons org licenses {kind.replace('-', ' ')}(?: [1-4] [05])?", "licenses")
    for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
]
SENTENCES += [
    (f"{label}-{number}", f"version {number.replace('.', ' ')}(?: 0)? of the {name}", "version")
    for label, name, numbers in (
        ("gpl", "(?:gnu )?(?:gpl|general public license)", ("2", "3")),
        ("lgpl", "(?:gnu )?(?:lgpl|(?:lesser|library) general public license)", ("2", "2.1", "3")),
        ("agpl", "(?:gnu )?(?:agpl|affero general public license)", ("3",)),
        ("mpl", "(?:mpl|mozilla public license)", ("1.1", "2")),
        ("apache", "apache license", ("2",)),
    )
    for number in numbers
]

_VERSION = "(?: version| v)?"

TITLES = [
    ("mit", "mit license (?:copyright|permission)", "mit"),
    ("mit-0", "mit no attribution", "attribution"),
    ("apache-2", f"apache(?: software)? license{_VERSION} ?2(?: 0)?", "apache"),
    ("apache-1.1", f"apache(?: software)? license{_VERSION} ?1 1", "apache"),
    ("bsd-2-clause", "bsd 2 clause", "clause"),
    ("bsd-3-clause", "bsd 3 clause", "clause"),
    ("bsd-4-clause", "bsd 4 clause", "clause"),
    ("0bsd", "bsd zero clause", "clause"),
    ("gpl-2", f"gnu general public license{PUBLISHED}{_VERSION} ?2(?: 0)?", "general"),
    ("gpl-3", f"gnu general public license{PUBLISHED}{_VERSION} ?3(?: 0)?", "general"),
    ("lgpl-2", f"gnu (?:lesser|library) general public license{PUBLISHED}{_VERSION} ?2(?: 0)?", "general"),
    ("lgpl-2.1", f"gnu lesser general public license{PUBLISHED}{_VERSION} ?2 1", "lesser"),
    ("lgpl-3", f"gnu lesser general public license{PUBLISHED}{_VERSION} ?3(?: 0)?", "lesser"),
    ("agpl-3", f"gnu affero general public license{PUBLISHED}{_VERSION} ?3(?: 0)?", "affero"),
    ("mpl-1.1", f"mozilla public license{_VERSION} ?1 1", "mozilla"),
    ("mpl-2", f"mozilla public license{_VERSION} ?2(?: 0)?", "mozilla"),
    ("epl-1", f"eclipse public license{_VERSION} ?1(?: 0)?", "eclipse"),
    ("epl-2", f"eclipse public license{_VERSION} ?2(?: 0)?", "eclipse"),
    ("eupl-1.2", f"european union public licen[cs]e{_VERSION} ?1 2", "european"),
    ("cddl-1", f"common development and distribution license(?: cddl)?{_VERSION} ?1(?: 0)?", "development"),
    ("isc", "isc license (?:copyright|permission)", "isc"),
    ("zlib", "zlib(?: libpng)? license", "zlib"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("bsl-1", "boost software license", "boost"),
    ("artistic-2", f"artistic license{_VERSION} 2(?: 0)?", "artistic"),
    ("python-2", "python software foundation license", "python"),
    ("php-3", f"php license{_VERSION} 3(?: 01?)?", "php"),
    ("ofl-1.1", "sil open font license", "font"),
    ("postgresql", "postgresql license", "postgresql"),
    ("odbl-1", "open database license", "database"),
    ("cc0-1", "cc0 1 0", "cc0"),
]
TITLES += [(label, name.replace("(?:cc|creative commons)", "creative commons"), "creative") for label, name, _ in NAMES if label.startswith("cc-by")]


class Rule(NamedTuple):
    priority: int
    label: str
    base: bool
    head: str
    keyword: str
    pattern: str
    score: float


def rules() -> list[Rule]:
    """All rules in order of priority. ``head`` is the first word of every match; ``keyword`` occurs in it."""
    made = [(label, True, p.split()[0], p.split()[-1], p, 1.0) for label, p in BASE_PHRASES]
    for head, form, score in FORMS:
        made += [(label, False, head, word, form.format(name=name), score) for label, name, word in NAMES]
    for listed, score in ((SENTENCES, 0.95), (TITLES, 0.6)):
        made += [(label, False, re.match("[a-z0-9]+", p)[0], word, p, score) for label, p, word in listed]
    return [Rule(k, lab, base, head, word, f"^{p}(?![^ ])", score) for k, (lab, base, head, word, p, score) in enumerate(made)]
