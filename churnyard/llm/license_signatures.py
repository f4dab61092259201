"""Wordings by which texts name licenses or hold parts of them, as regular expressions over words.

Texts are compared in lower case with one space between words and no ASCII punctuation. "license"
also stands for "licence".
"""

from __future__ import annotations

_V = "(?: version)? (?:v ?)?"
_CC = "(?: [1-4] [05])?(?: international| unported| generic)?"
_GPL = "(?:gnu )?general public license"
_LGPL = "(?:gnu )?(?:lesser|library) general public license"
_AGPL = "(?:gnu )?affero general public license"
_TERMS = "(?:(?:it|distributed|licensed|released|provided|available) under the terms of the )?"
_FSF = " as published by the free software foundation(?: either)? version "

# Titles that name a license without any words around them: license label, a keyword that the title
# always holds, and the title.
TITLES = (
    ("gpl", "general public licen", _GPL),
    ("gpl-1", "general public licen", f"{_GPL}{_V}1(?: 0)?"),
    ("gpl-2", "general public licen", f"{_GPL}{_V}2(?: 0)?"),
    ("gpl-3", "general public licen", f"{_GPL}{_V}3(?: 0)?"),
    ("lgpl", "general public licen", _LGPL),
    ("lgpl-2", "library general public licen", f"(?:gnu )?library general public license{_V}2(?: 0)?"),
    ("lgpl-2.1", "lesser general public licen", f"(?:gnu )?lesser general public license{_V}2(?: 1)?"),
    ("lgpl-3", "lesser general public licen", f"(?:gnu )?lesser general public license{_V}3(?: 0)?"),
    ("agpl", "affero general public licen", _AGPL),
    ("agpl-3", "affero general public licen", f"{_AGPL}{_V}3(?: 0)?"),
    ("gfdl", "free documentation licen", "(?:gnu )?free documentation license"),
    ("apache", "apache", "apache(?: software)? license"),
    ("apache-2", "apache", f"apache(?: software)? license{_V}2(?: 0)?"),
    ("mit", "massachusetts institute of technology licen", "massachusetts institute of technology license"),
    ("bsd", "berkeley software distribution licen", "berkeley software distribution license"),
    ("mpl", "mozilla public licen", "mozilla public license"),
    ("mpl-1.1", "mozilla public licen", f"mozilla public license{_V}1 1"),
    ("mpl-2", "mozilla public licen", f"mozilla public license{_V}2(?: 0)?"),
    ("epl", "eclipse public licen", "eclipse public license"),
    ("epl-1", "eclipse public licen", f"eclipse public license{_V}1(?: 0)?"),
    ("epl-2", "eclipse public licen", f"eclipse public license{_V}2(?: 0)?"),
    ("cpl-1", "common public licen", f"common public license(?:{_V}1(?: 0)?)?"),
    ("ipl-1", "ibm public licen", f"ibm public license(?:{_V}1(?: 0)?)?"),
    ("ms-pl", "microsoft public licen", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal licen", "microsoft reciprocal license"),
    ("npl", "netscape public licen", "netscape public license"),
    ("zpl", "zope public licen", "zope public license"),
    ("lppl", "latex project public licen", "latex project public license"),
    ("apsl", "apple public source licen", "apple public source license"),
    ("osl", "open software licen", "open software license"),
    ("afl", "academic free licen", "academic free license"),
    ("ncsa", "ncsa open source licen", "(?:university of illinois )?ncsa open source license"),
    ("artistic", "artistic licen", "artistic license"),
    ("artistic-2", "artistic licen", f"artistic license{_V}2(?: 0)?"),
    ("cddl-1", "common development and distribution licen", "common development and distribution license"),
    ("eupl", "european union public licen", "european union public license"),
    ("boost-1", "boost software licen", "boost software license"),
    ("ofl-1.1", "open font licen", "(?:sil )?open font license"),
    ("odbl", "open database licen", "open database license"),
    ("sspl", "server side public licen", "server side public license"),
    ("busl", "business source licen", "business source license"),
    ("wtfpl", "you want to public licen", "do what the fuck you want to public license"),
    ("cc", "creative commons", "creative commons license"),
    ("cc0", "creative commons zero", "creative commons zero(?: 1 0)?(?: universal)?"),
    ("cc-by", "creative commons attribution", f"creative commons attribution{_CC}"),
    ("cc-by-sa", "creative commons attribution", f"creative commons attribution share ?alike{_CC}"),
    ("cc-by-nd", "creative commons attribution", f"creative commons attribution no ?deriv(?:ative)?s?(?: works)?{_CC}"),
    ("cc-by-nc", "creative commons attribution", f"creative commons attribution non ?commercial{_CC}"),
    ("cc-by-nc-sa", "creative commons attribution", f"creative commons attribution non ?commercial share ?alike{_CC}"),
    ("cc-by-nc-nd", "creative commons attribution", f"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?{_CC}"),
)

# Wordings that tell by themselves, mostly from the licenses' own texts: license label, a keyword
# that the wording always holds, tier (1 is the best), confidence, and the wording.
SIGNATURES = (
    # Notices.
    ("public-domain", "public domain", 1, 0.9, "(?:released|placed|put|dedicated|donated|committed) (?:in|into|to) the public domain"),
    ("public-domain", "public domain", 3, 0.5, "(?<! not )(?<! not in )(?<! not in the )public domain"),
    ("proprietary", "all rights reserved", 3, 0.5, "all rights reserved"),
    ("proprietary", "proprietary and confidential", 1, 0.9, "proprietary and confidential"),
    ("proprietary", "strictly prohibited", 1, 0.9, "unauthorized (?:copying|use|reproduction|distribution) of this (?:file|software|document|work)(?: via any medium)? is strictly prohibited"),
    ("proprietary", "may be reproduced", 1, 0.9, "no part of this (?:publication|book|work|document|site|website) may be reproduced"),
    ("proprietary", "in whole or in part without", 1, 0.9, "reproduction in whole or in part without(?: written| prior written| express written)? permission is(?: strictly)? prohibited"),
    ("proprietary", "rewritten or redistributed", 1, 0.9, "may not be published broadcast rewritten or redistributed"),
    # MIT and its kin.
    ("mit", "person obtaining a copy of this software", 1, 1.0, "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "permission is hereby granted free of charge", 2, 0.7, "permission is hereby granted free of charge"),
    ("mit", "substantial portions of the software", 2, 0.8, "shall be included in all copies or substantial portions of the software"),
    ("x11", "other dealings in this software without", 1, 0.9, "to promote the sale use or other dealings in this software without prior written authorization"),
    ("isc", "with or without fee is hereby granted", 1, 1.0, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-0", "is hereby granted the software", 1, 1.0, "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "and without fee is hereby granted", 1, 0.9, "this software and its documentation for any purpose and without fee is hereby granted"),
    ("postgresql", "without a written agreement is hereby granted", 1, 1.0, "this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("boost-1", "person or organization obtaining a copy", 1, 1.0, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "copy of the font software", 1, 1.0, "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("ofl-1.1", "reserved font name", 2, 0.8, "with reserved font name"),
    ("json", "for good not evil", 1, 1.0, "the software shall be used for good not evil"),
    ("zlib", "plainly marked as such", 1, 1.0, "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("zlib", "origin of this software must not", 1, 1.0, "the origin of this software must not be misrepresented"),
    # BSD.
    ("bsd", "redistribution and use in source and binary forms", 2, 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "bsd", 2, 0.7, "bsd(?: style| like| type)? license[ds]?"),
    ("bsd", "bsd", 1, 1.0, "(?:licensed|released|distributed|available|published|provided|redistributed) under (?:the |a )?(?:terms of (?:the |a )?)?bsd(?: style| like| type)? license"),
    ("bsd", "bsd", 3, 0.5, "license bsd"),
    ("bsd-3", "endorse or promote products derived from", 1, 0.9, "may be used to endorse or promote products derived from this software without"),
    ("bsd-4", "all advertising materials mentioning", 1, 1.0, "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    # Apache.
    ("apache", "apache", 3, 0.5, "license apache"),
    ("apache-2", "required by applicable law or agreed to in writing", 1, 0.9, "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", "to the apache software foundation", 1, 0.9, "licensed to the apache software foundation(?: asf)? under one or more contributor license agreements"),
    ("apache-1.1", "developed by the apache software foundation", 1, 0.9, "this product includes software developed by the apache software foundation"),
    # GNU.
    ("gpl-2", "as published by the free software foundation", 1, 1.0, f"{_TERMS}{_GPL}{_FSF}2"),
    ("gpl-3", "as published by the free software foundation", 1, 1.0, f"{_TERMS}{_GPL}{_FSF}3"),
    ("lgpl-2", "as published by the free software foundation", 1, 1.0, f"{_TERMS}(?:gnu )?library general public license{_FSF}2"),
    ("lgpl-2.1", "as published by the free software foundation", 1, 1.0, f"{_TERMS}(?:gnu )?lesser general public license{_FSF}2 1"),
    ("lgpl-3", "as published by the free software foundation", 1, 1.0, f"{_TERMS}(?:gnu )?lesser general public license{_FSF}3"),
    ("agpl-3", "as published by the free software foundation", 1, 1.0, f"{_TERMS}{_AGPL}{_FSF}3"),
    ("gpl-2", "by contrast the gnu general public", 1, 1.0, "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("lgpl-2.1", "by contrast the gnu general public", 1, 1.0, "by contrast the gnu general public licenses are intended to guarantee your freedom to share and change free software"),
    ("gpl-3", "for software and other kinds of works", 1, 1.0, "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "for software and other kinds of works", 1, 1.0, "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lgpl-3", "incorporates the terms and conditions of version 3", 1, 1.0, "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license"),
    # Others' own texts.
    ("mpl-2", "copy of the mpl was not distributed", 1, 1.0, "if a copy of the mpl was not distributed with this file"),
    ("unlicense", "free and unencumbered software", 1, 1.0, "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck", 1, 1.0, "you just do what the fuck you want to"),
    ("artistic", "conditions under which a package may be copied", 1, 1.0, "to state the conditions under which a package may be copied"),
    ("artistic-2", "given free software package may be copied", 1, 1.0, "the terms under which a given free software package may be copied"),
    ("perl", "same terms as perl", 1, 0.9, "under the same terms as perl(?: itself)?"),
    ("ruby", "same terms as ruby", 1, 0.9, "under the same terms as ruby(?: itself)?"),
    ("python-2", "between the python software foundation", 1, 1.0, "this license agreement is between the python software foundation"),
    ("openssl", "developed by the openssl project", 1, 1.0, "this product includes software developed by the openssl project"),
    ("openssl", "cryptographic software written by eric young", 1, 1.0, "this product includes cryptographic software written by eric young"),
    ("php-3", "includes php software", 1, 0.9, "this product includes php software freely available from"),
    ("beerware", "you can buy me a beer", 1, 1.0, "this stuff is worth it you can buy me a beer in return"),
    ("cc0", "related or neighboring rights", 1, 0.9, "waived all copyright and related or neighboring rights"),
    ("cc", "redistribute the material in any medium or format", 2, 0.8, "copy and redistribute the material in any medium or format"),
    # Addresses of license texts.
    ("mit", "opensource org", 1, 0.9, "opensource org licenses mit(?: license)?(?: php)?"),
    ("isc", "opensource org", 1, 0.9, "opensource org licenses isc(?: license)?"),
    ("bsd-2", "opensource org", 1, 0.9, "opensource org licenses bsd 2 clause"),
    ("bsd-3", "opensource org", 1, 0.9, "opensource org licenses bsd 3 clause"),
    ("apache-2", "apache org", 1, 0.9, "apache org licenses license 2 0"),
    ("gpl", "gnu org", 2, 0.8, "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2", "gnu org", 1, 0.9, "gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3", "gnu org", 1, 0.9, "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu org", 2, 0.8, "gnu org (?:licenses|copyleft) lgpl"),
    ("lgpl-2.1", "gnu org", 1, 0.9, "gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3", "gnu org", 1, 0.9, "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu org", 1, 0.9, "gnu org licenses agpl(?: 3 0)?"),
    ("cc0", "creativecommons org", 1, 0.9, "creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "creativecommons org", 1, 0.9, "creativecommons org publicdomain mark(?: 1 0)?"),
    ("cc-by", "creativecommons org", 1, 0.9, "creativecommons org licenses by(?: [1-4] [05])?"),
    ("cc-by-sa", "creativecommons org", 1, 0.9, "creativecommons org licenses by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "creativecommons org", 1, 0.9, "creativecommons org licenses by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "creativecommons org", 1, 0.9, "creativecommons org licenses by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creativecommons org", 1, 0.9, "creativecommons org licenses by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creativecommons org", 1, 0.9, "creativecommons org licenses by nc nd(?: [1-4] [05])?"),
)
