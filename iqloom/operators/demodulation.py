"""Demodulate stored captures and compute error metrics."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
)

from iqloom.catalogue import Catalogue
from iqloom.constants import LABEL
from iqloom.functions.arrow import prevent_inlining
from iqloom.functions.demodulation import Receiver
from iqloom.functions.filters import MATCHED_TAPS
from iqloom.functions.numeric import is_finite, snr_band
from iqloom.functions.synchronisation import (
    recover_carrier,
    recover_timing,
    refine_phase,
)
from iqloom.operators.captures import (
    intact,
    filter_labelled,
    deduplicate_captures,
    filter_verifiable,
)


def decide_symbols(
    captures: DataFrame, receiver: Receiver, *extra_cols: str
) -> DataFrame:
    """Compute minimum-distance symbol decisions for each labelled capture using its labelled scheme."""
    decisions = filter_labelled(captures, receiver.catalogue).withColumn(
        "decided", receiver.decisions("i", "q", LABEL)
    )
    n_symbols = size("decided.symbols").alias("n_symbols")
    return deduplicate_captures(
        decisions.select("capture_id", LABEL, n_symbols, "decided.*", *extra_cols)
    )


def symbols_to_bits(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Return the plain and differentially decoded bitstreams of each labelled capture."""
    decoded = filter_labelled(captures, receiver.catalogue).withColumn(
        "decoded", receiver.both_codings("i", "q", LABEL)
    )
    bitstreams = decoded.select("capture_id", "decoded.*")
    return deduplicate_captures(bitstreams).select(
        "capture_id", size("bits").alias("n_bits"), "bits", "differential_bits"
    )


def error_rates(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Compute bit, symbol and raw error rates per labelled capture; null without valid transmitted symbols."""
    with_errors = filter_labelled(captures, receiver.catalogue).withColumn(
        "errors", _labelled_scheme_errors(receiver)
    )
    return deduplicate_captures(
        with_errors.select(
            "capture_id", LABEL, "errors.ber", "errors.ser", "errors.raw_ber"
        )
    )


def matched_filter_errors(
    captures: DataFrame, receiver: Receiver, taps: tuple[float, ...] = MATCHED_TAPS
) -> DataFrame:
    """Count bit errors per verifiable capture with and without matched filtering before the symbol decision."""
    with_errors = filter_verifiable(captures, receiver.catalogue).withColumns(
        {
            "plain": _labelled_scheme_errors(receiver),
            "filtered": _labelled_scheme_errors(replace(receiver, taps=taps)),
        }
    )
    error_exprs = (
        "plain.bit_errors AS errors_plain",
        "filtered.bit_errors AS errors_filtered",
    )
    return deduplicate_captures(
        with_errors.selectExpr("capture_id", "plain.n_bits", *error_exprs)
    )


def timing_offset_search(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Compute each verifiable capture's BER at every sampling offset. `is_best` marks the first minimum."""
    ber_by_offset = receiver.ber_by_offset("i", "q", "truth", LABEL).alias("rates")
    rates = deduplicate_captures(
        filter_verifiable(captures, receiver.catalogue).select(
            "capture_id", ber_by_offset
        )
    )
    best_offset = array_position("rates", array_min("rates")) - 1
    return (
        rates.select(
            "capture_id",
            best_offset.alias("best"),
            posexplode("rates").alias("sample_offset", "ber"),
        )
        .withColumn("is_best", col("sample_offset") == col("best"))
        .drop("best")
    )


def ber_by_snr(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Compute BER per scheme and true SNR band. Bits are pooled, so longer captures carry more weight."""
    with_errors = filter_verifiable(
        captures.filter(is_finite("snr_db")), receiver.catalogue
    ).select(
        "capture_id",
        LABEL,
        snr_band("snr_db").alias("snr_band"),
        _labelled_scheme_errors(receiver).alias("errors"),
    )
    return (
        deduplicate_captures(with_errors)
        .groupBy(LABEL, "snr_band")
        .agg(
            count("*").alias("n_captures"),
            count_if(col("errors.bit_errors") == 0).alias("n_error_free"),
            F.sum("errors.n_bits").alias("n_bits"),
            F.sum("errors.bit_errors").alias("n_errors"),
        )
        .withColumn("ber", col("n_errors") / col("n_bits"))
    )


def symbol_confusion(captures: DataFrame, receiver: Receiver) -> DataFrame:
    """Count (sent, decided) symbol pairs per scheme, up to the length of each capture's shorter sequence."""
    with_valid_truth = captures.filter(receiver.catalogue.accepts(LABEL, "truth"))
    decisions = decide_symbols(with_valid_truth, receiver, "truth")
    pairs = decisions.select(
        LABEL,
        inline(arrays_zip("truth", "symbols")).alias("sent_symbol", "decided_symbol"),
    )
    counts = (
        pairs.dropna()
        .groupBy(LABEL, "sent_symbol", "decided_symbol")
        .agg(count("*").alias("n_symbols"))
    )
    n_sent = F.sum("n_symbols").over(Window.partitionBy(LABEL, "sent_symbol"))
    return counts.withColumn("share", col("n_symbols") / n_sent)


def refine_carrier_phase(
    captures: DataFrame, receiver: Receiver, iterations: int = 10
) -> DataFrame:
    """Estimate each labelled capture's constant phase error and compute its BER before and after correction."""
    first_pass = struct(
        _labelled_scheme_errors(receiver).alias("before"),
        refine_phase("i", "q", LABEL, receiver, iterations).alias("fit"),
    )
    return (
        deduplicate_captures(filter_labelled(captures, receiver.catalogue))
        .withColumn("first_pass", prevent_inlining(first_pass))
        .select("capture_id", LABEL, "truth", "first_pass.*")
        .withColumn(
            "after",
            _symbol_rate_receiver(receiver).errors("fit.i", "fit.q", "truth", LABEL),
        )
        .selectExpr(
            "capture_id",
            "fit.phase_rad",
            "before.ber AS ber_before",
            "after.ber AS ber_after",
        )
    )


def demodulate_unsynchronised(
    captures: DataFrame,
    catalogue: Catalogue,
    taps: tuple[float, ...] = MATCHED_TAPS,
    differential: bool = False,
) -> DataFrame:
    """Demodulate each valid capture, recovering gain, timing, phase and frequency from its samples.

    Captures without a valid label are fitted against every scheme, and the best fit is kept. Transmitted symbols,
    where known, are used only to compute `ber`. The constellation is symmetric under rotation by `ambiguity_rad`,
    so the bits are correct only if the true initial phase is within half that angle, or if the coding is
    `differential`.
    """
    has_label = coalesce(catalogue.contains(LABEL), lit(False))
    synchronised = (
        deduplicate_captures(intact(captures))
        .withColumn("timed", prevent_inlining(recover_timing("i", "q", taps)))
        .withColumn("fit", recover_carrier("timed.i", "timed.q", LABEL, catalogue))
    )
    receiver = _symbol_rate_receiver(Receiver(catalogue, differential=differential))
    demodulated = synchronised.withColumns(
        {
            "bits": receiver.bits("fit.i", "fit.q", "fit.scheme"),
            "errors": receiver.errors("fit.i", "fit.q", "truth", LABEL),
        }
    )
    return demodulated.select(
        "capture_id",
        "fit.scheme",
        has_label.alias("scheme_from_label"),
        "timed.sample_offset",
        "fit.frequency_hz",
        "fit.phase_rad",
        "fit.ambiguity_rad",
        size("bits").alias("n_bits"),
        "bits",
        "errors.ber",
    )


def _labelled_scheme_errors(receiver: Receiver) -> Column:
    return receiver.errors("i", "q", "truth", LABEL)


def _symbol_rate_receiver(receiver: Receiver) -> Receiver:
    """Return a copy of `receiver` for input that is already scaled and has one sample per symbol."""
    return replace(receiver, samples_per_symbol=1, offset=0, taps=(), normalize=False)
