"""Plain-Python restatements of the text rules, for brute-force checks."""

import math

import regex

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　"
ASCII_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def clean(text):
    if text is None:
        return None
    out = regex.sub(r"['\p{Nd}]", "", text)
    return "".join(" " if ch in WHITESPACE else ch for ch in out)


def hashtags(text):
    return regex.findall(r"#[\p{L}\p{N}_]+", text.lower())


def valence(token, lexicon):
    low = token.lower()
    if low in lexicon:
        return lexicon[low]
    return lexicon.get(low.strip(ASCII_PUNCT), 0.0)


def lexicon_score(text, lexicon):
    if text is None:
        return None
    return float(sum(valence(t, lexicon) for t in clean(text).split(" ") if t))


def strict_topic(line, strict):
    for token in clean(line).split(" "):
        if token.lower() in strict:
            return strict[token.lower()]
    return None


def normalized_topic(text, normalized):
    if text is None:
        return None
    for tag in hashtags(text):
        if tag in normalized:
            return normalized[tag]
    return None


def rule_score(text, lexicon, mods, caps=0.733, decay=(1.0, 0.95, 0.9), excl=0.292, quest=0.18, alpha=15.0):
    if text is None:
        return None
    toks = [t for t in clean(text).split(" ") if t]
    words = [t.lower().strip(ASCII_PUNCT) for t in toks]
    degree = {**mods.get("booster", {}), **mods.get("dampener", {})}
    negation = mods.get("negation", {})
    before = mods.get("contrast_before", {})
    after = mods.get("contrast_after", {})
    is_caps = [t == t.upper() and t != t.lower() for t in toks]
    mixed = any(is_caps) and any(t != t.upper() for t in toks)
    shouted = [c and mixed for c in is_caps]
    at = next((i for i, w in enumerate(words) if w in before), None)
    total = 0.0
    for i, t in enumerate(toks):
        v = 0.0 if words[i] in degree else valence(t, lexicon)
        sign = (v > 0) - (v < 0)
        if shouted[i]:
            v += sign * caps
        for d in range(1, 4):
            j = i - d
            if j < 0:
                continue
            s = degree.get(words[j], 0.0) * decay[d - 1]
            if s != 0 and shouted[j]:
                s += math.copysign(caps, s)
            v += ((v > 0) - (v < 0)) * s
        for d in range(1, 4):
            j = i - d
            if j >= 0:
                v *= negation.get(words[j], 1.0)
        if at is not None and i < at:
            v *= before[words[at]]
        elif at is not None and i > at:
            v *= after[words[at]]
        total += v
    bangs = min(text.count("!"), 4)
    q = text.count("?")
    emphasis = bangs * excl + (min(q, 3) * quest if q > 1 else 0.0)
    total += ((total > 0) - (total < 0)) * emphasis
    return total / math.sqrt(total * total + alpha)


def dictionaries(spark, data_dir):
    """Topic by tag as written and by lower-cased tag, of the stored topic dictionary."""
    strict, normalized = {}, {}
    rows = spark.read.parquet(f"{data_dir}/topic_tags.parquet").collect()
    for r in sorted(rows, key=lambda r: (r.priority, r.topic)):
        strict.setdefault(r.tag, r.topic)
        normalized.setdefault(r.tag.lower(), r.topic)
    return strict, normalized


def lexicon(spark, data_dir):
    return {r.word: r.valence for r in spark.read.parquet(f"{data_dir}/lexicon.parquet").collect()}


def modifiers(spark, data_dir):
    kinds = {}
    for r in spark.read.parquet(f"{data_dir}/valence_modifiers.parquet").collect():
        kinds.setdefault(r.kind, {})[r.word] = r.weight
    return kinds
