-- uses: latest_close
SELECT * FROM latest_close
