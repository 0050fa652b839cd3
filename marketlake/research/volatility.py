"""Implied volatility of option prices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A price must lie this far inside its limits for a volatility to be told from it.
LEAST_MARGIN = 0.0001
DAYS_PER_YEAR = 365
#: Halvings of the search range, which begins at 0 to 64 standard deviations to expiry.
STEPS, MOST_DEVIATIONS = 56, 64.0

# Coefficients, highest power first, of the rational approximation of the normal distribution by J. F. Hart (1968).
_UPPER = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383, 112.079291497871, 221.213596169931,
          220.206867912376]
_LOWER = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461, 296.564248779674, 637.333633378831,
          793.826512519948, 440.413735824752]


def _polynomial(x: Column, coefficients: list[float]) -> Column:
    value = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        value = value * x + F.lit(coefficient)
    return value


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, though ``body`` uses it many times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def normal_cdf(x: Column) -> Column:
    """Standard normal distribution function, to about 15 decimal places."""

    def tail(size: Column) -> Column:
        near = _polynomial(size, _UPPER) / _polynomial(size, _LOWER)
        fraction = size + 1 / (size + 2 / (size + 3 / (size + 4 / (size + 0.65))))
        return F.exp(-size * size / 2) * F.when(size < 7.07106781186547, near).otherwise(1 / fraction / 2.506628274631)

    return _let(x, lambda x: _let(F.abs(x), lambda size: F.when(x > 0, 1 - tail(size)).otherwise(tail(size))))


def _out_of_the_money_price(low: Column, high: Column, distance: Column, deviation: Column) -> Column:
    """Model price of the option that is worth nothing if exercised now, from the lesser and the greater of spot and
    discounted strike and the logarithm of their ratio. By put-call parity one formula serves calls and puts."""
    return low * normal_cdf(deviation / 2 - distance / deviation) - high * normal_cdf(-deviation / 2 - distance / deviation)


def implied_deviation(price: Column, low: Column, high: Column, distance: Column) -> Column:
    """Standard deviation until expiry at which the model gives ``price``, found by halving; the price grows with it."""
    bounds = F.struct(F.lit(0.0).alias("low"), F.lit(MOST_DEVIATIONS).alias("high"))

    def halved(range_: Column, _: Column) -> Column:
        def half(middle: Column) -> Column:
            below = _out_of_the_money_price(low, high, distance, middle) < price
            return F.when(below, F.struct(middle.alias("low"), range_["high"].alias("high"))).otherwise(
                F.struct(range_["low"].alias("low"), middle.alias("high")))

        return _let((range_["low"] + range_["high"]) / 2, half)

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), bounds, halved, lambda r: (r["low"] + r["high"]) / 2)


def implied_volatility(options: DataFrame) -> DataFrame:
    """``options`` with the middle of bid and ask and the yearly volatility in percent that it implies.

    It is null where an input is missing, where spot, strike or days are not above 0, and where the price is not
    inside the limits that any volatility can reach. Everything is one column expression, without a shuffle.
    """
    spot, strike, rate = F.col("underlying_price"), F.col("strike"), F.col("interest_rate") / 100
    years = F.col("days_to_expiration") / DAYS_PER_YEAR
    discounted = strike * F.exp(-rate * years)
    call, put = F.col("side") == "call", F.col("side") == "put"
    worth = F.when(call, F.greatest(F.lit(0.0), spot - discounted)).when(put, F.greatest(F.lit(0.0), discounted - spot))
    most = F.when(call, spot).when(put, discounted)
    priced = options.withColumn("mid", (F.col("bid") + F.col("ask")) / 2).withColumns({
        "_extra": F.col("mid") - worth, "_low": F.least(spot, discounted), "_high": F.greatest(spot, discounted), "_years": years,
        "_distance": F.abs(F.log(F.try_divide(spot, discounted))),
        "_solvable": (spot > 0) & (strike > 0) & (years > 0) & rate.isNotNull()
        & (F.col("mid") - worth >= LEAST_MARGIN) & (most - F.col("mid") >= LEAST_MARGIN)})
    deviation = implied_deviation(F.col("_extra"), F.col("_low"), F.col("_high"), F.col("_distance"))
    solved = F.try_divide(100 * deviation, F.sqrt("_years"))
    return priced.withColumn("implied_volatility", F.when(F.col("_solvable"), solved)).drop(
        "_extra", "_low", "_high", "_years", "_distance", "_solvable")
