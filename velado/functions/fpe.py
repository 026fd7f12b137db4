"""Format-preserving encryption of digit strings (NIST SP 800-38G).

FF1 over any alphabet and FF3-1 over digits, written as Spark expressions: the Feistel rounds
are an ``aggregate`` over the round numbers carrying ``struct(A, B)``, AES is
Spark's ``aes_encrypt`` (CBC with a zero IV for FF1's CBC-MAC, ECB for FF3-1's
single block), and the big-number arithmetic is decimal arithmetic that never
exceeds 38 digits. FF1 halves of up to ``2^31`` values need whole numbers only.
Everything runs inside the JVM, so a column of any size encrypts on the
executors without Python workers.

Domains:

* FF1: 6 to 36 ASCII digits (each half fits in a ``bigint``), or a text of
  another alphabet of up to 36 characters. Below six
  digits the domain is under a million values, which the standard rejects.
* FF3-1: 6 to 56 ASCII digits (``2 * floor(log10(2^96))``).

Values outside the domain, NULL and ``''`` give NULL. Keys are AES-128,
-192 or -256 byte strings; the FF1 tweak is bytes, the FF3-1 tweak 7 bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from velado.functions.columns import bind

DIGITS = "0123456789"
RUT_ALPHABET = DIGITS + "K"
# Spark's numerals of any radix up to 36.
_NUMERALS = DIGITS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FF1_MIN, FF1_MAX = 6, 36  # of digits
FF3_MIN, FF3_MAX = 6, 56
FF1_ROUNDS, FF3_ROUNDS = 10, 8
_ZERO_IV = bytes(16)


def _two32() -> Column:
    return F.lit(4294967296).cast("decimal(10,0)")


def in_domain(col: Column, low: int, high: int) -> Column:
    """True for ASCII digit strings of ``low`` to ``high`` characters."""
    return col.rlike(rf"^[0-9]{{{low},{high}}}\z")


def _pow10(m: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), m)).cast("decimal(29,0)")


def _hex_mod(hex_str: Column, words: int, modulus: Column) -> Column:
    """The big-endian number written as ``8 * words`` hex digits, modulo
    ``modulus`` (at most ``10^28``), by Horner's rule over 32-bit words."""
    acc = F.lit(0).cast("decimal(38,0)")
    for k in range(words):
        w = F.conv(F.substring(hex_str, 8 * k + 1, 8), 16, 10).cast("decimal(10,0)")
        acc = F.pmod(acc * _two32() + w, modulus).cast("decimal(38,0)")
    return acc


def _hex_number(hex_str: Column) -> Column:
    """The number written as 24 hex digits."""
    high, low = (F.conv(part, 16, 10).cast("decimal(20,0)") for part in (F.substring(hex_str, 1, 8), F.substring(hex_str, 9, 16)))
    return high.cast("decimal(10,0)") * F.lit(str(2**64)).cast("decimal(20,0)") + low


def _short_hex_mod(hex_str: Column, modulus: Column) -> Column:
    """The number written as 16 hex digits, modulo at most ``2^31``, so that no step exceeds a ``bigint``."""
    high, low = (F.conv(F.substring(hex_str, at, 8), 16, 10).cast("bigint") for at in (1, 9))
    return ((high % modulus) * F.lit(2**32) + low) % modulus


def _digits_hex(number: Column, nbytes: Column) -> Column:
    """Hex of a ``bigint``, as ``nbytes`` bytes."""
    return F.lpad(F.hex(number), nbytes * 2, "0")


def _byte_hex(n: Column | int, nbytes: int) -> Column:
    return F.lpad(F.hex(F.lit(n).cast("bigint") if isinstance(n, int) else n.cast("bigint")), 2 * nbytes, "0")


def _str_m(c: Column, m: Column) -> Column:
    return F.lpad(c.cast("decimal(29,0)").cast("string"), m, "0")


# ---------------------------------------------------------------- FF1


def ff1_lengths(alphabet: str = DIGITS) -> tuple[int, int]:
    """Fewest and most characters of ``alphabet`` that FF1 encrypts: a million values at least, and halves of a ``bigint``."""
    radix = len(alphabet)
    if not 2 <= radix <= 36 or len(set(alphabet)) < radix:
        raise ValueError("an alphabet has 2 to 36 different characters")
    half = next(m for m in range(64, 0, -1) if radix**m < 2**63)
    return next(n for n in range(2, 64) if radix**n >= 1_000_000), 2 * half


def _power(radix: int, m: Column) -> Column:
    if radix == 10:
        return _pow10(m)
    powers = [F.lit(radix**k).cast("decimal(29,0)") for k in range(1, ff1_lengths(_NUMERALS[:radix])[1] // 2 + 1)]
    return F.element_at(F.array(*powers), m)


def _number(numerals: Column, radix: int) -> Column:
    return (numerals if radix == 10 else F.conv(numerals, radix, 10)).cast("bigint")


def _numerals(number: Column, radix: int, m: Column) -> Column:
    text = number.cast("string")
    return F.lpad(text if radix == 10 else F.conv(text, 10, radix), m, "0")


def _ff1(col: Column, key: bytes, tweak: bytes, decrypt: bool, alphabet: str) -> Column:
    """The rounds pass on the halves as numbers. What is the same in all rounds is worked out once per value, see :func:`bind`."""
    radix, (low, high) = len(alphabet), ff1_lengths(alphabet)
    inside = F.length(col).between(low, high) & (F.length(F.translate(col, alphabet, "")) == 0)
    n = F.length(col)
    u = F.floor(n / 2).cast("int")
    v = n - u
    b = F.ceil(F.ceil(v * F.lit(math.log2(radix))) / 8).cast("int")
    pad = F.pmod(F.lit(-len(tweak) - 1) - b, F.lit(16))
    head = F.concat(
        F.lit(f"010201{radix:06X}{FF1_ROUNDS:02X}"),
        _byte_hex(F.pmod(u, F.lit(256)), 1),
        _byte_hex(n, 4),
        F.lit(f"{len(tweak):08X}{tweak.hex().upper()}"),
        F.repeat(F.lit("00"), pad),
    )
    same = F.struct(
        F.translate(col, alphabet, _NUMERALS[:radix]).alias("text"),
        u.alias("u"),
        v.alias("v"),
        _power(radix, u).cast("bigint").alias("even_modulus"),
        _power(radix, v).cast("bigint").alias("odd_modulus"),
        head.alias("head"),
        b.alias("bytes"),
        (F.lit(16 + len(tweak) + 1) + pad + b).alias("length"),
        (8 * F.ceil(b / 4) + 8).cast("int").alias("hex_digits"),
    )

    def rounds(of: Column) -> Column:
        def drawn(turn: Column, half: Column) -> Column:
            """Hex of the 16 bytes that a round draws, of which 8 or 12 count."""
            msg = F.unhex(F.concat(of["head"], turn["hex"], _digits_hex(half, of["bytes"])))
            sealed = F.aes_encrypt(msg, F.lit(key), F.lit("CBC"), F.lit("PKCS"), F.lit(_ZERO_IV))
            return F.hex(F.substring(sealed, of["length"] + 1, F.lit(16)))

        def mixed(half: Column, hex_str: Column, modulus: Column) -> Column:
            """Halves of up to 2^31 values draw 8 bytes and do without decimals, which are slower."""
            short = _short_hex_mod(hex_str, modulus)
            long = _hex_number(F.lpad(F.substring(hex_str, F.lit(1), of["hex_digits"]), 24, "0"))
            short, long = (F.pmod(half - y if decrypt else half + y, modulus).cast("bigint") for y in (short, long))
            return F.when(of["odd_modulus"] <= 2**31, short).otherwise(long)

        def step(acc: Column, turn: Column) -> Column:
            modulus = F.when(turn["even"], of["even_modulus"]).otherwise(of["odd_modulus"])
            kept, changed = (acc["a"], acc["b"]) if decrypt else (acc["b"], acc["a"])
            both = F.struct(drawn(turn, kept).alias("hex"), modulus.alias("modulus"))
            new = bind(both, lambda x: mixed(changed, x["hex"], x["modulus"]))
            return F.struct(new.alias("a"), kept.alias("b")) if decrypt else F.struct(kept.alias("a"), new.alias("b"))

        order = range(FF1_ROUNDS)[::-1] if decrypt else range(FF1_ROUNDS)
        turns = F.array(*(F.struct(F.lit(f"{i:02X}").alias("hex"), F.lit(i % 2 == 0).alias("even")) for i in order))
        halves = F.struct(
            _number(F.substring(of["text"], F.lit(1), of["u"]), radix).alias("a"),
            _number(F.substring(of["text"], of["u"] + 1, of["v"]), radix).alias("b"),
        )
        return F.aggregate(
            turns,
            halves,
            step,
            lambda acc: F.concat(_numerals(acc["a"], radix, of["u"]), _numerals(acc["b"], radix, of["v"])),
        )

    return F.when(inside, F.translate(bind(same, rounds), _NUMERALS[:radix], alphabet))


def ff1_encrypt(col: Column, key: bytes, tweak: bytes = b"", alphabet: str = DIGITS) -> Column:
    """FF1 ciphertext of a text of ``alphabet`` (6 to 36 characters for digits, see :func:`ff1_lengths`), else NULL."""
    return _ff1(col, key, tweak, False, alphabet)


def ff1_decrypt(col: Column, key: bytes, tweak: bytes = b"", alphabet: str = DIGITS) -> Column:
    """FF1 plaintext of a text that :func:`ff1_encrypt` made, else NULL."""
    return _ff1(col, key, tweak, True, alphabet)


def _ff1_rut(col: Column, key: bytes, tweak: bytes, decrypt: bool) -> Column:
    plain = F.translate(col, "k .-", "K")
    done = _ff1(plain, key, tweak, decrypt, RUT_ALPHABET)

    def filled(cipher: Column) -> Column:
        """``cipher`` with the separators of ``col`` put back one after the other, each at its place."""

        def put(acc: Column, piece: Column) -> Column:
            at = acc["at"] + F.length(piece)
            before, after = F.substring(acc["text"], F.lit(1), at), F.substring(acc["text"], at + 1, F.length(col))
            text = F.concat(before, F.substring(col, at + 1, F.lit(1)), after)
            return F.struct(text.alias("text"), (at + 1).alias("at"))

        start = F.struct(cipher.alias("text"), F.lit(0).alias("at"))
        return F.when(cipher.isNotNull(), F.aggregate(F.split(col, "[ .-]", -1), start, put, lambda acc: acc["text"]))

    return F.when(col == "", col).otherwise(bind(done, filled))


def is_rut_text(col: Column) -> Column:
    """Whether :func:`encrypt_rut` keeps or encrypts a value instead of dropping it; NULL for NULL."""
    return (col == "") | F.translate(col, "k .-", "K").rlike(rf"^[0-9K]{{{FF1_MIN},{FF1_MAX}}}\z")


def encrypt_rut(col: Column, key: bytes, tweak: bytes = b"") -> Column:
    """A national ID number encrypted by FF1 over the digits and ``K``.

    Spaces, ``.`` and ``-`` keep their places, and ``k`` counts as ``K``. NULL
    and ``''`` stay; a value with any other character, or without 6 to 36 to
    encrypt, gives NULL."""
    return _ff1_rut(col, key, tweak, False)


def decrypt_rut(col: Column, key: bytes, tweak: bytes = b"") -> Column:
    """The national ID number that :func:`encrypt_rut` encrypted, with ``K`` in upper case."""
    return _ff1_rut(col, key, tweak, True)


# ---------------------------------------------------------------- FF3-1


def ff3_tweak(tweak: bytes | str) -> tuple[bytes, bytes]:
    """The two 4-byte halves (TL, TR) of a 56-bit FF3-1 tweak.

    TL is the first 28 bits followed by four zero bits; TR is bits 32 to 55,
    then bits 28 to 31, then four zero bits. A text tweak is hashed down to
    7 bytes first, so that any domain name can serve as a tweak."""
    if isinstance(tweak, str):
        import hashlib

        tweak = hashlib.sha256(tweak.encode("utf-8")).digest()[:7]
    if len(tweak) != 7:
        raise ValueError("an FF3-1 tweak is 56 bits (7 bytes)")
    tl = tweak[:3] + bytes([tweak[3] & 0xF0])
    tr = tweak[4:7] + bytes([(tweak[3] & 0x0F) << 4])
    return tl, tr


def _revb_hex(hex_str: Column) -> Column:
    """Byte-reversed hex string."""
    return F.regexp_replace(F.reverse(hex_str), "(.)(.)", "$2$1")


def _num_rev_hex(digits: Column) -> Column:
    """12-byte big-endian hex of NUM(REV(digits)), for up to 28 digits."""
    x = F.reverse(digits).cast("decimal(29,0)")
    two64 = F.lit("18446744073709551616").cast("decimal(20,0)")
    lo = x % two64
    hi = (x - lo) / two64  # exact: the remainder is gone before the division could round
    return F.concat(
        F.lpad(F.hex(hi.cast("bigint")), 8, "0"),
        F.lpad(F.conv(lo.cast("decimal(20,0)").cast("string"), 10, 16), 16, "0"),
    )


def _ff3(col: Column, key: bytes, halves: tuple[bytes, bytes], decrypt: bool) -> Column:
    tl, tr = halves
    n = F.length(col)
    u = F.ceil(n / 2).cast("int")
    v = n - u
    rev_key = F.lit(key[::-1])

    def round_mod(i: Column, x_digits: Column, m: Column) -> Column:
        even = F.pmod(i, F.lit(2)) == 0
        w = F.when(even, F.lit(int.from_bytes(tr, "big"))).otherwise(F.lit(int.from_bytes(tl, "big")))
        w_hex = F.lpad(F.hex(w.bitwiseXOR(i.cast("bigint"))), 8, "0")
        p_hex = F.concat(w_hex, _num_rev_hex(x_digits))
        enc = F.substring(F.aes_encrypt(F.unhex(_revb_hex(p_hex)), rev_key, F.lit("ECB"), F.lit("PKCS")), 1, 16)
        s_hex = _revb_hex(F.hex(enc))
        return _hex_mod(s_hex, 4, _pow10(m))

    start = F.struct(F.substring(col, 1, u).alias("a"), F.substring(col, u + 1, n).alias("b"))
    if not decrypt:

        def step(acc, i):
            m = F.when(F.pmod(i, F.lit(2)) == 0, u).otherwise(v)
            y = round_mod(i, acc["b"], m)
            c = F.pmod(F.reverse(acc["a"]).cast("decimal(29,0)") + y, _pow10(m))
            return F.struct(acc["b"].alias("a"), F.reverse(_str_m(c, m)).alias("b"))

        rounds = F.sequence(F.lit(0), F.lit(FF3_ROUNDS - 1))
    else:

        def step(acc, i):
            m = F.when(F.pmod(i, F.lit(2)) == 0, u).otherwise(v)
            y = round_mod(i, acc["a"], m)
            c = F.pmod(F.reverse(acc["b"]).cast("decimal(29,0)") - y, _pow10(m))
            return F.struct(F.reverse(_str_m(c, m)).alias("a"), acc["a"].alias("b"))

        rounds = F.sequence(F.lit(FF3_ROUNDS - 1), F.lit(0), F.lit(-1))
    out = F.aggregate(rounds, start, step, lambda acc: F.concat(acc["a"], acc["b"]))
    return F.when(in_domain(col, FF3_MIN, FF3_MAX), out)


def ff3_encrypt(col: Column, key: bytes, halves: tuple[bytes, bytes]) -> Column:
    """FF3-1 ciphertext of a digit string of 6 to 56 digits, else NULL.
    ``halves`` is ``(TL, TR)``, from :func:`ff3_tweak`."""
    return _ff3(col, key, halves, decrypt=False)


def ff3_decrypt(col: Column, key: bytes, halves: tuple[bytes, bytes]) -> Column:
    """FF3-1 plaintext of a digit string of 6 to 56 digits, else NULL."""
    return _ff3(col, key, halves, decrypt=True)
