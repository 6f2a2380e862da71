"""Brute-force reference implementations of the jobs, sharing no logic with the library.

They load whole tables into Python lists and compare all pairs, so they only suit small inputs.
"""
