"""FITS decoding on a small file assembled byte by byte in the test."""

from __future__ import annotations

import numpy as np

from skyweave.sources import fits


def _card(text: str) -> bytes:
    return text.ljust(80).encode("ascii")


def _pad(raw: bytes, fill: bytes) -> bytes:
    return raw + fill * (-len(raw) % 2880)


def _file(n_cols: int) -> bytes:
    primary = _pad(_card("SIMPLE  =                    T") + _card("BITPIX  =                    8")
                   + _card("NAXIS   =                    0") + _card("END"), b" ")
    cards = (_card("AIRMASS =                1.25 / made-up value for the test")
             + _card("OBJECT  = 'it''s a test'") + _card("END"))
    head = _pad(_card("XTENSION= 'BINTABLE'") + _card("BITPIX  =                    8")
                + _card("NAXIS   =                    2") + _card(f"NAXIS1  = {len(cards):>20}")
                + _card("NAXIS2  =                    1") + _card("PCOUNT  =                    0")
                + _card("GCOUNT  =                    1") + _card("TFIELDS =                    1")
                + _card("TTYPE1  = 'Field Header Card'") + _card(f"TFORM1  = '{len(cards)}A'") + _card("END"), b" ")
    head += _pad(cards, b"\0")
    dt = np.dtype([("NUMBER", ">i8")] + [(f"C{k}", ">f4") for k in range(n_cols - 1)])
    rows = np.zeros(2, dtype=dt)
    rows["NUMBER"] = [1, 2]
    for k in range(n_cols - 1):
        rows[f"C{k}"] = [k + 0.5, np.nan]
    hdr = [_card("XTENSION= 'BINTABLE'"), _card("BITPIX  =                    8"), _card("NAXIS   =                    2"),
           _card(f"NAXIS1  = {dt.itemsize:>20}"), _card("NAXIS2  =                    2"),
           _card("PCOUNT  =                    0"), _card("GCOUNT  =                    1"),
           _card(f"TFIELDS = {n_cols:>20}"), _card("TTYPE1  = 'NUMBER'"), _card("TFORM1  = 'K'")]
    for k in range(n_cols - 1):
        hdr += [_card(f"TTYPE{k + 2:<3}= 'C{k}'"), _card(f"TFORM{k + 2:<3}= 'E'")]
    table = _pad(b"".join(hdr) + _card("END"), b" ") + _pad(rows.tobytes(), b"\0")
    return primary + head + table


def test_cards_with_quotes_and_comments():
    cards = fits.parse_cards(_card("A       =                  2.5 / c") + _card("B       = 'x''y'") + _card("END"))
    assert cards == [("A", "2.5"), ("B", "x'y")]


def test_reads_14_and_16_column_tables(spark, tmp_path):
    for n in (14, 16):
        (tmp_path / f"f{n}.fits").write_bytes(_file(n))
    rows = fits.read_fits_catalog(spark, str(tmp_path)).orderBy("file_name", "row_no").collect()
    assert [(r.file_name, r.number) for r in rows] == [("f14.fits", 1), ("f14.fits", 2), ("f16.fits", 1), ("f16.fits", 2)]
    assert rows[0].ra == 0.5 and rows[0].vignet == 12.5 and rows[0].x_win is None
    assert rows[2].y_win == 14.5 and rows[1].ra is None
    h = fits.read_fits_headers(spark, str(tmp_path), ["AIRMASS", "OBJECT"]).collect()
    assert sorted(r.airmass for r in h) == [1.25, 1.25] and all(r.object is None for r in h)
