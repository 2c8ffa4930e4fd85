"""Character-by-character RFC 4180 parser, used as a reference implementation for the parallel reader."""

# Maps a state and character class to the next state. A missing transition means the record is malformed.
_STATE_TRANSITIONS = {
    "field start": {'"': "quoted", ",": "field start", "other": "plain"},
    "plain": {",": "field start", "other": "plain"},
    "quoted": {'"': "after quote", ",": "quoted", "\r": "quoted", "other": "quoted"},
    "after quote": {'"': "quoted", ",": "field start"},
}


def read_by_character(text: str) -> list[tuple[int, int, list[str] | None]]:
    """Return each record's start line, line count and fields. Malformed records span one line, with fields ``None``."""
    text = text + "\n"
    start = 0
    line_no = 1
    records = []
    while start < len(text):
        fields, end = _parse_record_at(text, start)
        line_count = text.count("\n", start, end)
        if text[start:end] not in ("\n", "\r\n"):
            records.append((line_no, line_count, fields))
        start, line_no = end, line_no + line_count
    return records


def _parse_record_at(text: str, start: int) -> tuple[list[str] | None, int]:
    fields, state = [[]], "field start"
    for offset in range(start, len(text)):
        character = text[offset]
        if state != "quoted" and text.startswith(("\n", "\r\n"), offset):
            return ["".join(field) for field in fields], text.index("\n", offset) + 1
        previous_state = state
        state = _STATE_TRANSITIONS[state].get(
            character if character in '",\r' else "other"
        )
        if state is None:
            break
        if state == "field start":
            fields.append([])
        elif character != '"' or previous_state == "after quote":
            fields[-1].append(character)
    return None, text.index("\n", start) + 1
