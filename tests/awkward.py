"""Small input tables consisting mostly of edge cases. All data, including the corrupt records, is synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import product
from math import inf, nan

import numpy as np

from iqloom.catalogue import Catalogue
from iqloom.constants import FEATURE_TABLE_COLUMNS
from iqloom.functions.filters import root_raised_cosine
from tests.support import modulate, noise, npy_bytes, shape_pulses

START = datetime(2025, 3, 9, 1, 58, 59, 999_999, timezone.utc)
CONSTELLATION_SIZES = {"BPSK": 2, "QPSK": 4, "16-QAM": 16}
INVALID_LABELS = [None, "", "bpsk", " QPSK", "16‑QAM", 'a "b", c', "two\r\nlines"]
SIDECAR_HEADER = "signal_type,snr_db,samples,timestamp,file_path,bits_file"
CHUNK_MICROS = 480_000


def tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "schemes": _make_scheme_rows(),
        "captures": _make_capture_rows(rng),
        **_make_capture_file_tables(rng),
        **_make_stream_tables(rng),
        "feature_rows": _make_feature_rows(rng),
        "feature_lines": _make_feature_lines(),
        "shaped_captures": _make_shaped_capture_rows(rng),
    }


def _make_scheme_rows():
    return [
        (
            s.name,
            s.index,
            s.bits_per_symbol,
            [(k, p.real, p.imag, s.symbols[k]) for k, p in enumerate(s.points)],
        )
        for s in reversed(Catalogue.standard().schemes)
    ]


def _make_recording(rng, scheme, n_symbols, snr_db=8):
    """Return samples and their ground-truth symbols. Samples are coarsely quantised to produce exact zeros and ties."""
    symbols = rng.integers(CONSTELLATION_SIZES[scheme], size=n_symbols)
    samples = (
        np.rint((modulate(scheme, symbols) + noise(rng, 4 * n_symbols, snr_db)) * 8) / 8
    )
    return samples, symbols.tolist()


def _make_capture_rows(rng):
    rows = []

    def add_capture(name, scheme="QPSK", n_symbols=12, **overrides):
        samples, symbols = _make_recording(rng, scheme, n_symbols)
        captured_at = START + timedelta(days=5 * len(rows))
        fields = dict(
            at=captured_at,
            label=scheme,
            snr=8.0,
            i=list(samples.real),
            q=list(samples.imag),
            truth=symbols,
        )
        rows.append((name, *{**fields, **overrides}.values()))

    for scheme in CONSTELLATION_SIZES:
        add_capture(f"plain {scheme}", scheme, 140)
        add_capture(f"silent {scheme}", scheme, i=[0.0] * 9, q=[0.0] * 9)
        add_capture(f"constant {scheme}", scheme, i=[0.1] * 11, q=[-0.7] * 11)
        for length in (1, 2, 3, 5):
            add_capture(
                f"{length} samples {scheme}",
                scheme,
                i=rng.normal(size=length),
                q=rng.normal(size=length),
            )
    add_capture("long", "16-QAM", 530)
    for idx, invalid_value in enumerate([None, nan, inf, -inf]):
        add_capture(f"late bad i {idx}", i=[1.0] * 600 + [invalid_value], q=[1.0] * 601)
        add_capture(f"early bad q {idx}", i=[1.0, 2.0], q=[invalid_value, 1.0])
    for idx, (i, q) in enumerate(
        [(None, None), (None, [1.0]), ([], []), ([1.0, 2.0], [1.0]), ([None], [None])]
    ):
        add_capture(f"unpaired {idx}", i=i, q=q)
    for idx, symbols in enumerate(
        [None, [], [3], [1, 2] * 300, [0, None], [0, 4], [-1], [-2, 1]]
    ):
        add_capture(f"truth {idx}", truth=symbols)
    for idx, label in enumerate(INVALID_LABELS):
        add_capture(f"label {idx}", label=label)
    for idx, snr in enumerate([None, nan, inf, -17.0, -0.0, 5.0, 39.999, 400.0]):
        add_capture(f"snr {idx}", snr=snr)
    for name in [
        "",
        " padded ",
        'comma, "quote"',
        "line\nbreak",
        "#hash",
        "back\\slash",
        "größe",
        "fine",
        "no_truth",
    ]:
        add_capture(name)
    add_capture("no time", at=None)
    add_capture(
        "before 1970", at=datetime(1969, 12, 31, 23, 59, 59, 999_500, timezone.utc)
    )
    return rows + [rows[1]] * (len(rows) // 2) + rows[::7]


def _make_capture_file_tables(rng):
    signal_files = []
    sidecar_files = []
    symbol_files = []
    missing = object()

    def random_arrival_time():
        return START + timedelta(minutes=int(rng.integers(10_000)))

    def add_files(stem, scheme="QPSK", n_symbols=12, suffix=".dat", **overrides):
        samples, symbols = _make_recording(rng, scheme, n_symbols)
        row = overrides.get("row", f"{scheme},8.5,{n_symbols},1700000000000,x,{{bits}}")
        text = overrides.get("text", "{header}\n{row}\n")
        if isinstance(text, str):
            text = text.format(
                header=SIDECAR_HEADER, row=row.format(bits=f"metadata/{stem}_bits.npy")
            )
        files = (
            (
                signal_files,
                f"signals/{stem}{suffix}",
                overrides.get("signal", samples.astype("<c8").tobytes()),
            ),
            (sidecar_files, f"metadata/{stem}.csv", text),
            (
                symbol_files,
                f"metadata/{stem}_bits.npy",
                overrides.get("truth", npy_bytes(symbols)),
            ),
        )
        for table, path, content in files:
            if content is not missing:
                table.append((path, random_arrival_time(), content))

    for idx, scheme in enumerate(CONSTELLATION_SIZES):
        add_files(f"{scheme}_{idx}_1700000000000", scheme, 140)
    for stem in [
        "fine",
        "",
        "with space.v2",
        "größe",
        "BPSK_007_1700000000000",
        "QPSK_1_5",
        "QPSK_1234567890_5",
    ]:
        add_files(stem)
    add_files("long", "16-QAM", 530)
    add_files("upper", suffix=".DAT")
    add_files("partial", suffix=".dat.tmp")
    add_files("no_signal", signal=missing)
    add_files("no_sidecar", text=missing)
    add_files("no_truth", truth=missing)
    one_sample = np.array([1 + 2j], "<c8").tobytes()
    non_finite = np.array([complex(nan, inf), complex(1, -inf)], "<c8").tobytes()
    for idx, signal in enumerate(
        [
            None,
            b"",
            b"abc",
            one_sample,
            one_sample + b"torn",
            one_sample + non_finite,
            bytes(64),
        ]
    ):
        add_files(f"signal {idx}", signal=signal)
    texts = [
        None,
        "",
        "{header}",
        "{header}\n",
        "{header}\r\n{row}\r\n",
        "{header}\n{row}",
        "{header}\n{row}\nx,y\n",
    ]
    for idx, text in enumerate(
        [*texts, "{row}\n", "{header} \n{row}\n", "{header}\n\n{row}\n"]
    ):
        add_files(f"text {idx}", text=text)
    sidecar_rows = [
        '"QPSK"," 1e1 ","+7","-3","a,""b""","{bits}"',
        "QPSK,,,,,{bits}",
        'QPSK,"","","","",{bits}',
        "QPSK,NaN,1.0,1e3,x,{bits}",
        "QPSK,1e999,2147483648,9223372036854775808,x,{bits}",
        "QPSK,.5,-2147483648,9223372036854775807,x,{bits}",
        "QPSK,1d,٣,0x10, x ,{bits}",
        "QPSK,1,1,1,x,metadata/fine_bits.npy",
        "BPSK,1,1,1,x,metadata/fine_bits.npy",
        "QPSK ,1,1,1,x,{bits}",
        "#QPSK,1,1,1,x,{bits}",
        ",1,1,1,x,{bits}",
        "QPSK,1,1,1,x,",
        ",,,,,",
        "QPSK,1,1,1,{bits}",
        "QPSK,1,1,1,x,{bits},extra",
    ]
    for idx, row in enumerate(sidecar_rows):
        add_files(f"QPSK_{idx}_1", row=row)
    valid_npy = npy_bytes([0, 1, 2, 3])
    dtype_cases = [
        npy_bytes([1, 3], dtype) for dtype in ("<i4", "|u1", "<f8", ">i8", "<i2", "O")
    ]
    value_cases = [
        npy_bytes(values) for values in ([], [4], [-1], [2**32 + 1], [[1], [2]], 1)
    ]
    corrupt_cases = [
        None,
        b"",
        valid_npy[:9],
        valid_npy[:40],
        valid_npy[:-1],
        valid_npy + b"more",
        b"x" + valid_npy[1:],
        npy_bytes([])[:-1],
    ]
    for idx, npy_content in enumerate(dtype_cases + value_cases + corrupt_cases):
        add_files(f"truth {idx}", truth=npy_content)
    sidecar_files.append(("metadata/notes.txt", random_arrival_time(), "nothing"))
    return {
        "signal_files": signal_files,
        "sidecar_files": sidecar_files,
        "symbol_files": symbol_files,
    }


def _make_stream_tables(rng):
    samples, transmissions, votes = [], [], []

    def add_samples(stream_id, first_idx, values, dropped=()):
        for offset, value in enumerate(values):
            if offset not in dropped:
                sampled_at = START + timedelta(
                    seconds=first_idx // CHUNK_MICROS % 50 * 15,
                    milliseconds=40 * offset,
                )
                received_at = sampled_at + timedelta(
                    seconds=[0.5, 15, 16, -1][offset // 16 % 4]
                )
                ts = None if offset % 11 == 0 else sampled_at
                samples.append(
                    (
                        stream_id,
                        first_idx + offset,
                        ts,
                        received_at,
                        value.real,
                        value.imag,
                    )
                )

    def add_vote(stream_id, chunk_no, labels, seconds=0):
        votes.append(
            (
                len(votes) * 7919 % 1009,
                stream_id,
                chunk_no,
                START + timedelta(seconds=seconds),
                *labels,
            )
        )

    def add_chunk(stream_id, chunk_no, scheme, n_symbols=10, dropped=(), **overrides):
        values, symbols = _make_recording(rng, scheme, n_symbols)
        add_samples(stream_id, chunk_no * CHUNK_MICROS, values, dropped)
        fields = {"label": scheme, "snr": 8.125, "truth": symbols, **overrides}
        transmissions.append(
            (
                stream_id,
                chunk_no,
                START + timedelta(seconds=chunk_no % 50 * 15),
                *fields.values(),
            )
        )
        add_vote(
            stream_id,
            chunk_no,
            [scheme, *rng.choice(list(CONSTELLATION_SIZES), 2)],
            chunk_no % 50 * 15,
        )

    for chunk_no, scheme in enumerate(CONSTELLATION_SIZES):
        add_chunk(1, chunk_no, scheme, 150, dropped={0, 5, 6, 63, 64, *range(100, 140)})
    add_samples(1, 3 * CHUNK_MICROS - 5, np.arange(11) * (1 + 1j))
    for chunk_no in (-1, 4, 5, 2**22, 2**24, 2**40 + 1):
        add_chunk(1, chunk_no, "QPSK")
    for chunk_no, symbols in enumerate([None, [], [1], [3, 0] * 40, [0, None], [4]]):
        add_chunk(2, chunk_no, "QPSK", truth=symbols)
    for chunk_no, label in enumerate(INVALID_LABELS):
        add_chunk(3, chunk_no, "BPSK", label=label)
    for chunk_no, snr in enumerate(
        [None, nan, -inf, -0.004, -0.0, 0.005, 0.375, 2.675, 1234.5]
    ):
        add_chunk(4, chunk_no, "16-QAM", snr=snr)
    add_chunk(5, 0, "BPSK", 3, dropped={0, 4, 8})
    add_samples(5, CHUNK_MICROS, np.zeros(20, complex))
    add_samples(5, 2 * CHUNK_MICROS, np.full(70, 0.1 + 0.3j))
    add_samples(6, 7, np.array([1j]))
    for idx, (i, q) in enumerate([(None, 1.0), (1.0, nan), (inf, 1.0), (1.0, -inf)]):
        samples += [(7, idx, START, START, i, q), (1, 100 + idx, START, START, i, q)]

    for chunk_no, labels in enumerate(
        product(["BPSK", "QPSK", "16-QAM", None, "π"], repeat=3)
    ):
        if chunk_no % 40 != 7:
            add_vote(8, chunk_no + 2**21 - 60, labels, 15 * chunk_no)
        transmissions.append(
            (
                8,
                chunk_no + 2**21 - 60,
                START + timedelta(seconds=15 * chunk_no),
                "BPSK",
                chunk_no / 2 - 12,
                None,
            )
        )
    add_vote(1, 0, ["QPSK"] * 3, 0)
    add_vote(1, 1, [None] * 3, 3600)
    add_vote(1, 2, ["BPSK"] * 3, -60)
    add_vote(5, 1, ["BPSK", None, "QPSK"])
    return {
        "stream_samples": samples
        + samples[40:170]
        + [samples[2]] * (len(samples) // 2),
        "transmissions": transmissions + transmissions[::3],
        "chunk_votes": votes + votes[::3],
    }


def _make_shaped_capture_rows(rng):
    rows, pulse = [], root_raised_cosine(n_symbols=11)

    def add_capture(
        scheme="QPSK",
        n_symbols=20,
        start_offset=3,
        is_differential=True,
        length=None,
        **overrides,
    ):
        symbols = rng.integers(CONSTELLATION_SIZES[scheme], size=n_symbols).tolist()
        clean_signal = shape_pulses(
            scheme, symbols, pulse, start_offset, is_differential
        )[:length]
        samples = clean_signal + noise(rng, len(clean_signal), 6)
        fields = dict(
            label=scheme,
            snr=6.0,
            taps=pulse,
            offset=start_offset,
            differential=is_differential,
        )
        arrays = dict(i=list(samples.real), q=list(samples.imag), truth=symbols)
        rows.append((len(rows) - 3, *{**fields, **arrays, **overrides}.values()))

    for scheme, is_differential in product(CONSTELLATION_SIZES, (False, True)):
        add_capture(scheme, 300, is_differential=is_differential)
    for length in (1, 44, 47, 48, 51, 52):
        add_capture(length=length)
    edge_cases = {
        "label": INVALID_LABELS,
        "snr": [None, nan, -inf],
        "taps": [None, [], [1.0, None], [nan], [inf, 1.0], [0.0], [0.3, -2.0]],
        "offset": [None, -1, 0, 2**31 - 1],
        "differential": [None],
        "i": [None, [], [1.0], [nan] * 127, [None] * 127],
        "truth": [None, [], [4], [0, None], [1], [2] * 90],
    }
    for name, values in edge_cases.items():
        for value in values:
            add_capture(**{name: value})
    return rows + rows[::4]


def _make_feature_rows(rng):
    rows = []
    for row_id, label in enumerate([*list(CONSTELLATION_SIZES) * 20, *INVALID_LABELS]):
        values = [*rng.normal(row_id % 3, 0.2, 8), 0.1]
        if row_id % 5 == 0:
            values[row_id % 9] = [None, nan, inf, -inf][row_id % 4]
        rows.append((row_id * 2**33 - 5, *values, label, None, 8000.0))
    return rows


def _make_feature_lines():
    def make_line(first="1.5", label="BPSK", last="8000"):
        return f"{first},2,3,4,5,6,7,8,9,{label},0.5,{last}"

    number_cases = [
        "",
        '""',
        "inf",
        "-inf",
        "+inf",
        " inf",
        "NaN",
        "1e999",
        " -1.5E-3 ",
        '"7"',
        "1.",
        ".5",
        ".",
        "1d",
        "−1",
    ]
    label_cases = ["", '""', '"QPSK"', " bpsk ", '"a,""b"""', 'a"b', '"open', "\\"]
    header = ",".join(FEATURE_TABLE_COLUMNS)
    line_cases = [
        header,
        None,
        "",
        " ",
        header + " ",
        make_line(),
        make_line(),
        make_line()[:9],
        make_line() + ",1",
        "," * 11,
        "1," * 30_000,
    ]
    lines = [
        *map(make_line, [*number_cases, " ", "#NUM!"]),
        *(make_line(label=label) for label in label_cases),
        make_line(last=""),
        *line_cases,
    ]
    return [
        (f"part{idx % 3}.csv", idx // 3 + 1, line) for idx, line in enumerate(lines)
    ]
