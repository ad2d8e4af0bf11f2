"""Settlement of field-service work on Spark: closed orders, materials used,
segment rules and tariff prices, reported by technician, city, segment,
concept and day."""

# Bumped whenever results or the on-disk layout of resumable runs change;
# resumable runs are keyed by it.
__version__ = "0.2.0"
