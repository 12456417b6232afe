"""A slow, obviously-correct annotator used only to check the Spark layers.

It follows the layer rules literally, one message at a time, with Python
string offsets (code points).
"""

from __future__ import annotations

import regex

WS = r"[\t\n\x0b\f\r \p{Z}]"
TOKEN = (r"https?://[^\t\n\x0b\f\r \p{Z}]+|@[\p{L}\p{N}_]+|#[\p{L}\p{N}_]+"
         r"|[\p{L}\p{N}\p{M}_]+(?:'[\p{L}\p{N}\p{M}_]+)*")
COVER = regex.compile(rf"(?s)(?P<tok>{TOKEN})|(?P<ws>{WS}+)|(?P<other>.)")
SPLIT_RUN = regex.compile(r"[.!?…]+")
IS_WS = regex.compile(rf"{WS}")
LINE_BREAK = set("\n\r  ")


def tokens_and_spaces(msg):
    toks, spaces = [], []
    for m in COVER.finditer(msg):
        if m.group("ws") is not None:
            spaces.append((m.start(), m.end(), m.group(), "space"))
        elif m.group("tok") is not None:
            toks.append((m.start(), m.end(), m.group(), "word"))
        else:
            toks.append((m.start(), m.end(), m.group(), "punct"))
    return toks, spaces


def splits(msg):
    out = []
    for m in SPLIT_RUN.finditer(msg):
        if m.end() == len(msg) or IS_WS.match(msg[m.end()]):
            out.append((m.start(), m.end(), m.group(), "split"))
    return out


def sentences(msg, toks, spl):
    out, pos = [], 0
    breaks = [i for i, ch in enumerate(msg) if ch in LINE_BREAK]
    while True:
        nxt = [t for t in toks if t[0] >= pos]
        if not nxt:
            return out
        start = nxt[0][0]
        ends = [s[1] for s in spl if s[1] > start]
        lb = [b for b in breaks if b >= start]
        limit = lb[0] if lb else len(msg)
        before = [t for t in toks if t[0] >= start and t[1] <= limit]
        end = before[-1][1]
        if ends and ends[0] < end:
            end = ends[0]
        out.append((start, end, msg[start:end], "sentence"))
        pos = end if not lb or end < lb[0] else lb[0] + 1


def sentence_of(tok, sents):
    for i, s in enumerate(sents):
        if s[0] <= tok[0] and tok[1] <= s[1]:
            return i
    return None


def tags(toks, lexicon):
    out = []
    for t in toks:
        if t[3] != "word":
            out.append(None)
            continue
        w = t[2]
        if w.lower() in lexicon:
            out.append(lexicon[w.lower()])
        elif regex.match(r"\p{Nd}", w):
            out.append("CD")
        elif regex.match(r"\p{Lu}", w):
            out.append("NNP")
        elif w.endswith("ly"):
            out.append("RB")
        elif w.endswith("ed"):
            out.append("VBD")
        else:
            out.append("NN")
    return out


def runs(msg, toks, tg, sents, allowed, heads, label):
    out, cur = [], []
    def flush():
        if cur and any(tg[i] in heads for i in cur):
            s, e = toks[cur[0]][0], toks[cur[-1]][1]
            out.append((s, e, msg[s:e], label))
    for i, t in enumerate(toks):
        ok = t[3] == "word" and tg[i] in allowed
        if ok and cur and sentence_of(toks[cur[-1]], sents) == sentence_of(t, sents) and cur[-1] == i - 1:
            cur.append(i)
        else:
            flush()
            cur = [i] if ok else []
    flush()
    return out


def mentions(msg, toks, gaz):
    found = {}
    longest = max((len(k.split(" ")) for k in gaz), default=0)
    for i in range(len(toks)):
        for n in range(1, longest + 1):
            group = toks[i:i + n]
            if len(group) < n or any(t[3] != "word" for t in group):
                break
            key = " ".join(t[2].lower() for t in group)
            for etype, phrase in gaz.get(key, []):
                span = (etype, group[0][0], group[-1][1])
                found[span] = min(found.get(span, phrase), phrase)
    out = []
    for (etype, s, e), phrase in found.items():
        inside = any(t == etype and s2 <= s and e <= e2 and (s2, e2) != (s, e)
                     for (t, s2, e2) in found)
        if not inside:
            out.append((etype, s, e, msg[s:e], phrase))
    return out


def gazetteer_index(rows):
    gaz = {}
    for phrase, etype in rows:
        words = [w for w in regex.split(rf"{WS}+", phrase.lower()) if w]
        if words:
            gaz.setdefault(" ".join(words), []).append((etype, phrase))
    return gaz


def lexicon_index(rows):
    lex = {}
    for word, tag in rows:
        k = word.lower()
        lex[k] = min(lex.get(k, tag), tag)
    return lex
