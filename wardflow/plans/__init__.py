"""The clinic's reports and analyses, implemented as DataFrame transformations."""
