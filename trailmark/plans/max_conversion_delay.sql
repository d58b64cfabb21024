SELECT max(conversion_seconds) AS max_conversion_seconds FROM attributed
