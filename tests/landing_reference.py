"""A character-by-character CSV record parser used as a brute-force check.

It walks one file's text exactly as the landing rules describe and is only
meant for small test inputs.
"""

from __future__ import annotations


def parse_file(lines: list[tuple[int, str]]) -> list[tuple]:
    """``(first_line, n_fields, review, sentiment, status)`` of every non-header record."""
    text = "".join(line + "\n" for _, line in sorted(lines))
    out = []
    i, n, line_no = 0, len(text), 1
    seen_header = False
    while i < n:
        first = line_no
        start = i
        fields, cur, at_start, in_q, open_quote = [], [], True, False, False
        while True:
            if i >= n:
                open_quote = True
                break
            c = text[i]
            if in_q:
                if c == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    in_q = False
                    i += 1
                    continue
                if c == "\n":
                    line_no += 1
                cur.append(c)
                i += 1
                continue
            if c == "\n":
                if i > start and text[i - 1] == "\r":
                    cur.pop()
                raw = text[start:i]
                if raw.endswith("\r"):
                    raw = raw[:-1]
                line_no += 1
                i += 1
                fields.append("".join(cur))
                break
            if c == ",":
                fields.append("".join(cur))
                cur, at_start = [], True
                i += 1
                continue
            if c == '"' and at_start:
                in_q, at_start = True, False
                i += 1
                continue
            at_start = False
            cur.append(c)
            i += 1
        if open_quote:
            if not seen_header:
                seen_header = True
                continue
            out.append((first, None, None, None, "open_quote"))
            continue
        if raw == "":
            continue
        if not seen_header:
            seen_header = True
            continue
        values = [f if f != "" else None for f in fields]
        review = values[0]
        sentiment = values[1] if len(values) > 1 else None
        if len(values) == 2 and review == "review" and sentiment == "sentiment":
            status = "header"
        elif len(values) != 2:
            status = "field_count"
        else:
            status = "ok"
        out.append((first, len(values), review, sentiment, status))
    return out
