"""The library version, recorded with every run."""

VERSION = "0.3.0"
