"""Data quality audits that detect malformed, duplicate and implausible data before it is charted."""
