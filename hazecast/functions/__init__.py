"""Column expressions: time, derived values, risk bands, error metrics, JSON access and display text."""
