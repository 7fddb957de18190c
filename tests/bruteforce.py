"""Plain-Python statements of the text rules, used as test oracles.

They run row by row in plain Python over small inputs; the library computes the
same things as Spark jobs.
"""

from __future__ import annotations

import regex

TOKEN = regex.compile(r"\p{Lu}\.|\p{L}+(?:['’]\p{L}+)*|[^\s\p{L}]")


def tokens_with_offsets(text: str):
    return [(m.group(0), m.start(), m.end()) for m in TOKEN.finditer(text)]


def entity_spans(text: str, gazetteer: dict[str, str]):
    """Kept matches [(span, label)] by start, longest first, non-overlapping."""
    if text is None:
        return []
    n = max(len(tokens_with_offsets(s)) for s in gazetteer) if gazetteer else 0
    toks = tokens_with_offsets(text)
    found = []
    for i in range(len(toks)):
        for length in range(min(n, len(toks) - i), 0, -1):
            span = text[toks[i][1]:toks[i + length - 1][2]]
            key = regex.sub(r"['’]s$", "", span)
            if key in gazetteer:
                found.append((i, length, span, gazetteer[key]))
    found.sort(key=lambda m: (m[0], -m[1]))
    kept, end = [], -1
    for start, length, span, label in found:
        if start > end:
            kept.append((span, label))
            end = start + length - 1
    return kept


def normalize(raw: str) -> str:
    return raw.replace("’s", "").replace("J. ", "").replace("'s", "")


def sentiment(text: str, lexicon_rows):
    """(polarity, subjectivity, hits) of a text under the lexicon rules."""
    words, boosts, negs = {}, {}, set()
    for word, kind, pol, subj, inten in lexicon_rows:
        if kind == "word":
            words.setdefault(word, []).append((pol, subj))
        elif kind == "intensifier":
            boosts.setdefault(word, []).append(inten)
        elif kind == "negator":
            negs.add(word)
    words = {w: (sum(p for p, _ in v) / len(v), sum(s for _, s in v) / len(v)) for w, v in words.items()}
    boosts = {w: sum(v) / len(v) for w, v in boosts.items()}
    toks = [t for t, _, _ in tokens_with_offsets(text.lower())]
    pols, subjs = [], []
    for i, t in enumerate(toks):
        if t not in words:
            continue
        pol, subj = words[t]
        prev1 = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        if prev1 in boosts:
            f = boosts[prev1]
            pol = max(-1.0, min(1.0, pol * f))
            subj = max(0.0, min(1.0, subj * f))
            negated = prev1 in negs or prev2 in negs
        else:
            negated = prev1 in negs
        if negated:
            pol = pol * -0.5
        pols.append(pol)
        subjs.append(subj)
    if not pols:
        return 0.0, 0.0, 0
    return sum(pols) / len(pols), sum(subjs) / len(subjs), len(pols)


_MARKUP = regex.compile(r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
                        r"|<aside\b.*?</aside\s*>|<[a-z/!][^>]*>")


def page_text(doc):
    """Plain text of an HTML page under the stated removal and decoding rules."""
    import html.entities
    if doc is None:
        return ""
    s = _MARKUP.sub("", doc)

    def ref(m):
        body = m.group(1)
        if body.startswith("amp"):
            return "&" + (body[4:] if body[3:4] == ";" else body[3:])
        num = regex.match(r"#([0-9]{1,7});", body)
        if num and 0 < int(num.group(1)) <= 0x10FFFF and not 0xD800 <= int(num.group(1)) <= 0xDFFF:
            return chr(int(num.group(1))) + body[num.end():]
        hx = regex.match(r"#[xX]([0-9a-fA-F]{1,6});", body)
        if hx and 0 < int(hx.group(1), 16) <= 0x10FFFF and not 0xD800 <= int(hx.group(1), 16) <= 0xDFFF:
            return chr(int(hx.group(1), 16)) + body[hx.end():]
        nm = regex.match(r"([A-Za-z][A-Za-z0-9]*);", body)
        if nm and nm.group(1) in html.entities.name2codepoint:
            return chr(html.entities.name2codepoint[nm.group(1)]) + body[nm.end():]
        return "&" + body

    parts = s.split("&")
    s = parts[0] + "".join(ref(regex.match(r"(?s)(.*)", p)) for p in parts[1:])
    return regex.sub(r"[\n\t]+", " ", s)


_CAP = regex.compile(r"^\p{Lu}\p{Ll}+$")


def gap_pairs(text: str, gazetteer: dict[str, str]):
    """Adjacent capitalised token pairs (one space apart) outside every kept match."""
    toks = tokens_with_offsets(text)
    n = max(len(tokens_with_offsets(s)) for s in gazetteer)
    found = []
    for i in range(len(toks)):
        for length in range(min(n, len(toks) - i), 0, -1):
            key = regex.sub(r"['’]s$", "", text[toks[i][1]:toks[i + length - 1][2]])
            if key in gazetteer:
                found.append((i, length))
    found.sort(key=lambda m: (m[0], -m[1]))
    covered, end = set(), -1
    for start, length in found:
        if start > end:
            covered.update(range(start, start + length))
            end = start + length - 1
    out = []
    for i in range(len(toks) - 1):
        a, b = toks[i], toks[i + 1]
        if (_CAP.match(a[0]) and _CAP.match(b[0]) and text[a[2]:b[1]] == " "
                and i not in covered and i + 1 not in covered):
            out.append(a[0] + " " + b[0])
    return out
