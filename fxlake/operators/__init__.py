"""DataFrame -> DataFrame operators of the exchange-rate workload."""
