SELECT * FROM downloaded_features QUALIFY rank() OVER (ORDER BY fetched_at DESC, file_id DESC) = 1
