"""A Spark data lake for the logs of roadside licence-plate recognizers."""

__version__ = "0.1.0"
