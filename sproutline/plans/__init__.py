"""The two batch stages: normalise raw records, then annotate them with growth bands."""
