"""Models trained on the log: attack type, payload language and daily volume."""
