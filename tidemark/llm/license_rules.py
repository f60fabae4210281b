"""Signature rules for licence statements, over a text's lower-case words joined by single spaces.

``LICENSES`` names each licence once: label, words of which every mention of it
holds one, and a pattern of its names.  ``RULES`` applies the usual forms of a
statement (a tag, a grant, a link, a bare name) to each; ``NOTICES`` adds
sentences that licence texts and file headers carry.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    priority: int
    confidence: float


# label | keywords | names
LICENSES = """
agpl-3.0 | affero | gnu affero general public licen[cs]e(?: v(?:ersion )?3)?
agpl-3.0 | agpl agplv3 agpl3 | agpl(?: ?v?3)?(?: 0)?
gpl | gnu | gnu general public licen[cs]e
gpl-1.0 | gpl gplv1 gpl1 | gpl ?v?1(?: 0)?
gpl-2.0 | gpl gplv2 gpl2 | gpl ?v?2(?: 0)?(?: only| or later)?
gpl-2.0 | gnu | gnu general public licen[cs]e v(?:ersion )?2
gpl-3.0 | gpl gplv3 gpl3 | gpl ?v?3(?: 0)?(?: only| or later)?
gpl-3.0 | gnu | gnu general public licen[cs]e v(?:ersion )?3
lgpl-2.1 | lgpl lgplv2 lgpl2 | lgpl ?v?2 1(?: only| or later)?
lgpl-2.1 | lesser library | gnu (?:lesser|library) general public licen[cs]e v(?:ersion )?2(?: 1)?
lgpl-3.0 | lgpl lgplv3 lgpl3 | lgpl ?v?3(?: 0)?(?: only| or later)?
lgpl-3.0 | lesser | gnu lesser general public licen[cs]e v(?:ersion )?3
lgpl | lesser | gnu lesser general public licen[cs]e
gfdl-1.3 | gnu | gnu free documentation licen[cs]e
apache | apache | apache licen[cs]e
apache-1.1 | apache | apache(?: software)? licen[cs]e v(?:ersion )?1 1
apache-2.0 | apache | apache(?: software)? licen[cs]e v(?:ersion )?2(?: 0)?
apache-2.0 | apache | apache 2(?: 0)?
mit | mit expat | (?:mit|expat) licen[cs]e
mit-0 | attribution | mit no attribution
x11 | x11 | x11 licen[cs]e
bsd-2-clause | bsd freebsd | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
0bsd | 0bsd | 0bsd
isc | isc | isc licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e v(?:ersion )?1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: v(?:ersion )?2(?: 0)?)?
mpl-2.0 | mpl | mpl 2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e v(?:ersion )?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: v(?:ersion )?2(?: 0)?)?
cddl-1.0 | cddl | cddl(?: 1 0)?
cddl-1.0 | distribution | common development and distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e
eupl-1.2 | eupl | eupl(?: 1 [0-2])?
eupl-1.2 | union | european union public licen[cs]e
osl-3.0 | open | open software licen[cs]e
afl-3.0 | academic | academic free licen[cs]e
artistic-2.0 | artistic | artistic licen[cs]e(?: v?(?:ersion )?[12](?: 0)?)?
bsl-1.0 | boost | boost software licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
php-3.01 | php | php licen[cs]e
python-2.0 | python psf | (?:python|psf|python software foundation) licen[cs]e
ruby | ruby | ruby licen[cs]e
perl | perl | same terms as perl itself
ncsa | illinois | university of illinois (?:ncsa )?open source licen[cs]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | font | sil open font licen[cs]e
ofl-1.1 | ofl | ofl 1 1
cecill-2.1 | cecill | cecill(?: [bc])?(?: licen[cs]e)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
upl-1.0 | universal | universal permissive licen[cs]e
vim | vim | vim licen[cs]e
odbl-1.0 | odbl | odbl(?: 1 0)?
odbl-1.0 | database | open (?:data commons open )?database licen[cs]e
odc-by-1.0 | commons | open data commons attribution licen[cs]e
pddl-1.0 | commons | open data commons public domain dedication(?: and licen[cs]e)?
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-sa | creative | creative commons attribution share ?alike
cc-by | creative | creative commons attribution
elastic-2.0 | elastic | elastic licen[cs]e(?: 2 0)?
sspl-1.0 | server | server side public licen[cs]e
busl-1.1 | business | business source licen[cs]e
proprietary | proprietary | proprietary(?: and confidential)?(?: software)? licen[cs]e
""".strip().splitlines()

# label | keyword | sentence
NOTICES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
apache-2.0 | compliance | you may not use this file except in compliance with the license
mpl-2.0 | subject | this source code form is subject to the terms of the mozilla public license
unlicense | unencumbered | free and unencumbered software released into the public domain
cc-by | creative | this work is licensed under a creative commons
public-domain | domain | (?:released|placed|dedicated) (?:in)?to the public domain
proprietary | reserved | all rights reserved
proprietary | redistributed | may not be (?:copied|reproduced)(?: or)? redistributed
""".strip().splitlines()

_GRANT = r"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms of (?:the )?)?"
_TAG = "spdx licen[cs]e identifier "
_LINK = "(?:opensource|spdx|gnu|apache|creativecommons) org licen[cs]es "


def _rule(label: str, keywords: str, pattern: str, priority: int, confidence: float) -> Rule:
    return Rule(label, tuple(keywords.split()), re.compile(f"(?<= )(?:{pattern})(?= )"), priority, confidence)


def _rules() -> list[Rule]:
    rules, tagged = [], set()
    for line in LICENSES:
        label, keywords, names = (x.strip() for x in line.split(" | "))
        rules.append(_rule(label, keywords, names, 1, 0.6))
        rules.append(_rule(label, keywords, _GRANT + f"(?:{names})", 3, 0.95))
        if label not in tagged:
            tagged.add(label)
            words = re.sub("[-.]", " ", label)
            rules.append(_rule(label, "identifier", _TAG + words + "(?: only| or later)?", 4, 1.0))
            rules.append(_rule(label, "org", _LINK + words, 3, 0.9))
    for line in NOTICES:
        label, keyword, sentence = (x.strip() for x in line.split(" | "))
        rules.append(_rule(label, keyword, sentence, 2, 0.5 if label == "proprietary" else 0.9))
    return rules


RULES = _rules()

# Phrases whose every place is reported, whatever the rules find around them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
