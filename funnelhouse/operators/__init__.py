"""DataFrame-to-DataFrame operators: validation, keyed merges, keys, star schema,
quality, risk and reports. None of them writes; ``funnelhouse.plans`` does."""
