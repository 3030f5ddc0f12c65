"""Texts and one-line notices of common licences, by SPDX identifier.

Longer texts and the names that notices use lie in licences.json.
"""

import json
import re
from pathlib import Path

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so"""

_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_NOTICES = ["Licensed under {}", "Licensed under the {}", "Distributed under the {}", "License: {}", "SPDX-License-Identifier: {}",
            *(f"This {what} is licensed under {the}{{}}" for what in ("work", "software", "project", "file", "program", "code")
              for the in ("", "the "))]


def _forms(text: str) -> set[str]:
    """`text` as it is found: with or without its title, list numbers and appendix."""
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms = {text, terms, terms + end}
    if len(text) < 5_000:
        forms |= {form.partition("\n")[2] for form in forms}
        forms |= {re.sub(r"(?m)^\s*\d\.\s", "", form) for form in forms}
    return forms


_SHORT_TEXTS = [
    ("MIT", f"""MIT License

{_MIT_GRANT}, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

{_MIT_WARRANTY}"""),
    ("MIT-0", f"""MIT No Attribution

{_MIT_GRANT}.

{_MIT_WARRANTY}"""),
    ("ISC", f"""ISC License

{_ISC_GRANT}, provided that the above
copyright notice and this permission notice appear in all copies.

{_ISC_WARRANTY}"""),
    ("0BSD", f"""Zero-Clause BSD

{_ISC_GRANT}.

{_ISC_WARRANTY}"""),
]


def _known() -> list[tuple[str, str]]:
    data = json.loads(Path(__file__).with_name("licences.json").read_text(encoding="utf-8"))
    texts = _SHORT_TEXTS + [(x["license_id"], x["text"]) for x in data["texts"]]
    notices = [(i, notice.format(name)) for i, names in data["names"].items() for name in names for notice in _NOTICES]
    return texts + [(i, form) for i, text in texts for form in sorted(_forms(text) - {text})] + notices


#: (SPDX identifier, text) of every known text and notice.
LICENCE_TEXTS = _known()
