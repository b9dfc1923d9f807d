"""Unoptimized pure-Python reference implementations of the input formats, independent of the library to cross-check it."""

import gzip
import heapq
import math
import re
import zlib
from collections import Counter, namedtuple
from decimal import ROUND_HALF_UP, Context, Decimal

Value = namedtuple("Value", "type text")
Order = namedtuple("Order", "order_id amount profit quantity category sub_category")
Sale = namedtuple(
    "Sale", "sale_no product quantity unit_price total sold_at price_text"
)

FILE_KEYS = ("orderID", "amount", "profit", "quantity", "category", "subCategory")
MESSAGE_KEYS = ("OrderID", "Amount", "Profit", "Quantity", "Category", "SubCategory")
ESCAPES = {
    '"': '"',
    "'": "'",
    "\\": "\\",
    "/": "/",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
}


class InvalidInputError(Exception):
    pass


def number(text):
    if text is not None and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def integer(text, bits=32):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    return None


def decimal(text, limit="1E15", places="0.01"):
    if number(text) is None or Decimal(text).copy_abs() >= Decimal(limit):
        return None
    return Decimal(text).quantize(Decimal(places), ROUND_HALF_UP, Context(prec=60))


def double_text(value):
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    sign, digits, exponent = Decimal(repr(value)).normalize().as_tuple()
    digits = "".join(map(str, digits))
    return f"{'-' * sign}{digits[0]}.{digits[1:] or 0}E{exponent + len(digits) - 1}"


def split_message_lines(text):
    if not text:
        return [""]
    lines = re.split(r"\r?\n", text)
    while lines and not lines[-1]:
        lines.pop()
    return lines


def file_lines(path, data):
    if path.endswith(".gz"):
        try:
            data = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return []
    lines = re.split(
        r"\r\n|\r|\n", data.decode("utf-8", "replace").removeprefix("\ufeff")
    )
    return lines if lines[-1] else lines[:-1]


def parse_sale_fields(fields):
    fields = list(fields or [])
    while fields and not fields[-1]:
        fields.pop()
    if len(fields) < 5:
        return None
    quantity = integer(fields[2])
    price = number(fields[3].strip(" "))
    if quantity is None or price is None:
        return None
    return Sale(
        fields[0],
        fields[1],
        quantity,
        price,
        quantity * price,
        fields[4],
        fields[3].strip(" "),
    )


def split_quoted_fields(line):
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "bare"
    return None if state == "quoted" else fields


class JsonParser:
    def __init__(self, text):
        self.text, self.at = text, 0

    def take(self, pattern):
        match = re.compile(rf"[ \t\r\n]*({pattern})").match(self.text, self.at)
        self.at = match.end() if match else self.at
        return match and match[1]

    def need(self, pattern):
        if not (token := self.take(pattern)):
            raise InvalidInputError
        return token

    def string(self):
        escape = r"""\\["'\\/bfnrt]|\\u[0-9a-fA-F]{4}"""
        quoted = self.take(
            rf""""(?:[^"\\\x00-\x1f]|{escape})*"|'(?:[^'\\\x00-\x1f]|{escape})*'"""
        )
        if quoted is None:
            return None
        text = re.sub(
            escape,
            lambda match: ESCAPES.get(match[0][1]) or chr(int(match[0][2:], 16)),
            quoted[1:-1],
        )
        surrogates_merged = text.encode("utf-16", "surrogatepass").decode(
            "utf-16", "surrogatepass"
        )
        return surrogates_merged.encode("utf-8", "replace").decode()

    def items(self, closing_pattern, parse_item):
        if self.take(closing_pattern):
            return []
        items = [parse_item()]
        while self.need(f",|{closing_pattern}") == ",":
            items.append(parse_item())
        return items

    def member(self):
        key = self.string()
        key = self.need(r"\w+") if key is None else key
        self.need(":")
        return key, self.value()

    def value(self):
        if (text := self.string()) is not None:
            return Value("string", text)
        if self.take(r"\{"):
            return Value("object", self.items(r"\}", self.member))
        if self.take(r"\["):
            return Value("array", self.items(r"\]", self.value))
        if literal := self.take("true|false|null"):
            return Value("null" if literal == "null" else "boolean", literal)
        return Value(
            "number", self.need(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
        )


def parse_json_object(line):
    """Parse the JSON object at the start of a line; return (members, trailing text), or (None, None) on failure."""
    parser = JsonParser(line)
    try:
        value = parser.value()
    except InvalidInputError:
        return None, None
    return (
        (value.text, line[parser.at :].strip(" \t\r\n"))
        if value.type == "object"
        else (None, None)
    )


def file_record(line):
    members, trailing_text = parse_json_object(line)
    if members is None or trailing_text:
        return None
    values = [dict(members).get(key, Value("null", None)) for key in FILE_KEYS]
    if any(value.type in ("object", "array") for value in values):
        return None
    fields = [None if value.type == "null" else value.text for value in values]
    amount, profit, quantity = (
        0.0 if text is None else number(text) for text in fields[1:4]
    )
    if (
        None in (amount, profit, quantity)
        or quantity % 1
        or not -(2**31) <= quantity < 2**31
    ):
        return None
    return Order(fields[0], amount, profit, int(quantity), *fields[4:])


def message_record(line):
    members, _ = parse_json_object(line)
    if members is None or len(dict(members)) < len(members):
        return None
    fields = []
    for key in MESSAGE_KEYS:
        json_type, text = dict(members).get(key, (None, None))
        if key not in ("Amount", "Profit", "Quantity"):
            fields.append(text if json_type == "string" else None)
        elif json_type == "number":
            fields.append((int(Decimal(text)) + 2**31) % 2**32 - 2**31)
        else:
            fields.append(integer(text) if json_type == "string" else None)
    return None if None in fields else Order(*fields)


def parse_any_record(line):
    if order := message_record(line):
        return "message", order
    order = file_record(line)
    return ("file", order) if order and order.order_id is not None else (None, None)


def to_table_row(order):
    return tuple(
        (
            double_text(value)
            if isinstance(value, float)
            else str(value) if isinstance(value, int) else value
        )
        for value in order
    )


class BitReader:
    def __init__(self, data):
        self.bits = "".join(f"{byte:08b}" for byte in data)
        self.at = 0

    def peek(self, count):
        return self.bits[self.at : self.at + count]

    def take(self, count):
        bits, self.at = self.peek(count), self.at + count
        if len(bits) < count:
            raise InvalidInputError
        return bits

    def byte(self):
        bits, self.at = self.peek(8), self.at + 8
        return int(bits, 2) if len(bits) == 8 else 0

    def literal(self):
        lead = self.byte()
        continuation_count = (
            1
            if 0xC0 <= lead < 0xE0
            else 2 if 0xE0 <= lead < 0xF0 else 3 if 0xF0 <= lead < 0xF8 else 0
        )
        return bytes([lead, *(self.byte() for _ in range(continuation_count))])


def codec(payload):
    tag = payload[0] if payload else 0
    return (
        "five_bit"
        if tag >> 5 == 4
        else "huffman" if tag >> 4 == 10 else "gzip" if tag == 0xBF else "plain"
    )


def encode_five_bit(text):
    def is_letter(char):
        return char.isascii() and char.isalpha()

    upper_mode = next((char.isupper() for char in text if is_letter(char)), False)
    bits = [f"100{upper_mode:d}"]
    for char, next_char in zip(text, text[1:] + " "):
        is_isolated_case_change = (
            is_letter(char)
            and char.isupper() != upper_mode
            and is_letter(next_char)
            and next_char.isupper() == upper_mode
        )
        if char == " ":
            bits.append("11011")
        elif is_isolated_case_change or not is_letter(char):
            bits.append("111" + BitReader(char.encode()).bits)
        else:
            bits.append(
                "00000" * (char.isupper() != upper_mode) + f"{ord(char) % 32:05b}"
            )
            upper_mode = char.isupper()
    return bytes(
        int(byte.ljust(8, "0"), 2) for byte in re.findall(".{1,8}", "".join(bits))
    )


def _decode_five_bit(payload):
    reader, data = BitReader(payload), bytearray()
    upper_mode = reader.take(4) == "1001"
    while reader.peek(3) == "111" or len(reader.peek(5)) == 5:
        if reader.peek(3) == "111":
            reader.take(3)
            data += reader.literal()
        elif token := int(reader.take(5), 2):
            data.append(32 if token == 27 else token + (64 if upper_mode else 96))
        else:
            upper_mode = not upper_mode
    return data


def decode_huffman(payload):
    """Return the decoded bytes, the number of symbols in the code table and the total code length in bits."""
    reader = BitReader(payload)
    code_table = {}
    code_length = 0
    reader.take(4)
    while reader.take(1) == "0":
        pass
    while reader.peek(2) != "11":
        if reader.peek(1) == "1":
            reader.take(2)
        else:
            while reader.take(1) == "0":
                code_length += 1
        code = reader.take(code_length)
        if not code or any(
            code.startswith(existing_code) for existing_code in code_table
        ):
            raise InvalidInputError
        code_table[code] = (
            reader.take(2) if reader.peek(2) == "10" else reader.literal()
        )
    reader.take(2)
    data, code_bits = bytearray(), 0
    while reader.peek(1):
        code = ""
        while code not in code_table:
            code += reader.take(1)
        data += reader.literal() if code_table[code] == "10" else code_table[code]
        code_bits += len(code)
    return data, len(code_table), code_bits


def compute_optimal_code_size(text):
    """Return the symbol count and the total length in bits of an optimal prefix code for the text."""
    counts = list(Counter(text).values())
    weights = sorted(
        [count for count in counts if count > 1] + [counts.count(1)] * (1 in counts)
    )
    symbol_count = len(weights)
    code_bits = sum(weights) * (len(weights) == 1)
    while len(weights) > 1:
        merged = heapq.heappop(weights) + heapq.heappop(weights)
        heapq.heappush(weights, merged)
        code_bits += merged
    return symbol_count, code_bits


def gunzip(data):
    if not data.startswith(b"\x1f\x8b"):
        raise InvalidInputError
    decompressed = b""
    while data.startswith(b"\x1f\x8b"):
        decompressor = zlib.decompressobj(31)
        try:
            decompressed += decompressor.decompress(data)
        except zlib.error as error:
            raise InvalidInputError from error
        if not decompressor.eof:
            raise InvalidInputError
        data = decompressor.unused_data
    return decompressed


def decode(payload):
    """Decode a payload and return (is_valid, text)."""
    if payload is None:
        return True, None
    decoders = {
        "plain": bytes,
        "five_bit": _decode_five_bit,
        "huffman": lambda data: decode_huffman(data)[0],
        "gzip": lambda data: gunzip(data[1:]),
    }
    try:
        return True, decoders[codec(payload)](payload).decode("utf-8", "replace")
    except InvalidInputError:
        return False, None
