"""Descriptive analyses of inspection outcomes, farm histories and the register."""
